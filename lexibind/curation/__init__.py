"""Read-only reports for curators who maintain the vocabularies and process the review queues."""
