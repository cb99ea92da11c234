"""Models that predict a code when no vocabulary entry matches."""
