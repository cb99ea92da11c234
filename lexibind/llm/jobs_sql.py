"""DuckDB SQL for the corpus job outputs that do not depend on a model or on random sampling."""

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"

# Water-filling: raise the allocation per unit of weight until no additional source exceeds its cap.
SOURCE_TARGETS = f"""
    WITH RECURSIVE sized AS (SELECT doc_id, source, len({_WORDS.format("text")}) AS size FROM documents),
    sources AS (
        SELECT source, sum(size)::BIGINT AS source_size,
               [5, 2, 1][1 + (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3] AS weight
        FROM sized GROUP BY source
    ),
    levels(level) AS (
        SELECT sum(source_size) / sum(weight) FROM sources
        UNION
        SELECT sum(if(level * weight > 3 * source_size, -2, 1) * source_size)
               / sum(weight) FILTER (level * weight <= 3 * source_size)
        FROM sources, levels GROUP BY level
    )
    SELECT doc_id, size, source_size, least(3 * source_size, weight * (SELECT max(level) FROM levels)) AS target
    FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""

BASE_TEXT_STATISTICS = f"""
    WITH split AS (
        SELECT doc_id, coalesce(text, '') AS text, {_WORDS.format("text")} AS words,
               [line FOR line IN string_split(coalesce(text, ''), chr(10)) IF len({_WORDS.format("line")}) > 0] AS lines
        FROM documents
    ),
    placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
    windows AS (
        SELECT doc_id, place, word || ' ' || lead(word) OVER text || ' ' || lead(word, 2) OVER text AS phrase
        FROM placed WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    ),
    repeated AS (
        SELECT doc_id, unnest([place, place + 1, place + 2]) AS place
        FROM (FROM windows WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1)
    ),
    covered AS (SELECT doc_id, count(DISTINCT place) AS n_covered FROM repeated GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words,
           coalesce(length(array_to_string(words, '')), 0) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_covered, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
    FROM split LEFT JOIN covered USING (doc_id)
"""

SIMILAR_DOCUMENT_GROUPS = f"""
    WITH RECURSIVE split AS (
        SELECT doc_id,
               {_WORDS.format("translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')")} AS words
        FROM documents
    ),
    placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
    shingles AS (
        SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER text, lead(word, 2) OVER text) AS shingle
        FROM placed WINDOW text AS (PARTITION BY doc_id ORDER BY place)
        QUALIFY place = 1 OR lead(word, 2) OVER text IS NOT NULL
    ),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
    links AS (
        SELECT one.doc_id, other.doc_id AS partner
        FROM sized one JOIN sized other ON one.shingle = other.shingle AND one.doc_id <> other.doc_id
        GROUP BY one.doc_id, other.doc_id, one.size, other.size
        HAVING 100 * count(*) >= 90 * (one.size + other.size - count(*))
    ),
    reached(doc_id, origin) AS (
        SELECT doc_id, doc_id FROM documents UNION SELECT partner, origin FROM reached JOIN links USING (doc_id)
    )
    SELECT doc_id,
           (SELECT count(*) FROM shingles WHERE shingles.doc_id = documents.doc_id) AS n_shingles,
           (SELECT min(origin) FROM reached WHERE reached.doc_id = documents.doc_id) AS component_id,
           (SELECT count(*) FROM links WHERE links.doc_id = documents.doc_id) AS n_links
    FROM documents
"""


def _host_and_path_sql(url: str) -> str:
    stripped_url = f"regexp_replace(trim({url}), '^(([A-Za-z][A-Za-z0-9+.-]*:)?//)?([^/?#]*@)?', '')"
    path = f"regexp_replace(regexp_extract({stripped_url}, '^[^/?#]*([^?#]*)', 1), '/+', '/', 'g')"
    return f"trim(lower(regexp_extract({stripped_url}, '^[^/?#:]*')), '*.') AS host, rtrim({path}, '/') AS path"


# Compares every capture with every URL list entry. Hosts are treated as domain names, not IP addresses.
CAPTURE_VERDICTS = f"""
    WITH fetched AS (SELECT DISTINCT url, fetched_at, {_host_and_path_sql("url")} FROM captures),
    entries AS (SELECT *, {_host_and_path_sql("pattern")} FROM url_list WHERE action IN ('block', 'allow', 'remove')),
    latest AS (
        SELECT url, fetched_at, entries.*
        FROM fetched JOIN entries ON entries.host <> '' AND ends_with('.' || fetched.host, '.' || entries.host)
             AND starts_with(fetched.path || '/', entries.path || '/') AND effective_at <= fetched_at
        QUALIFY 1 = row_number() OVER (
            PARTITION BY url, fetched_at, entries.host, entries.path
            ORDER BY effective_at DESC, action <> 'block', action, expires_at DESC NULLS FIRST
        )
    ),
    deciding AS (
        FROM latest WHERE action <> 'remove' AND coalesce(fetched_at < expires_at, true)
        QUALIFY row_number() OVER (PARTITION BY url, fetched_at ORDER BY length(host) DESC, length(path) DESC) = 1
    )
    SELECT captures.*, coalesce(action, 'unlisted') AS verdict, host || path AS pattern,
           effective_at AS listed_since, verdict <> 'block' AS kept
    FROM captures LEFT JOIN deciding USING (url, fetched_at)
"""

# Enumerates all conversation prefixes. Turn numbers must be unique per conversation, except in duplicate rows.
CONVERSATION_PREFIXES = """
    WITH paths AS (
        SELECT conv_id, list([coalesce(role, ''), coalesce(text, '')] ORDER BY turn NULLS FIRST) AS turns
        FROM conversations GROUP BY conv_id
    ),
    nodes AS (
        SELECT turns[:depth] AS prefix, depth, min(conv_id) AS conv_id, count(*) AS n_convs,
               string_agg(conv_id, ',' ORDER BY conv_id) FILTER (depth = len(turns)) AS ends
        FROM (SELECT *, unnest(range(len(turns) + 1)) AS depth FROM paths) GROUP BY prefix, depth
    ),
    children AS (SELECT prefix[:depth - 1] AS prefix, count(*) AS n_children FROM nodes WHERE depth > 0 GROUP BY 1),
    subtrees AS (
        SELECT prefix[:top] AS prefix, count(*) FILTER (n_children IS NULL) AS n_leaves,
               sum((n_convs - 1) * coalesce(strlen(prefix[-1][2]), 0))::BIGINT AS saved_tokens
        FROM (SELECT *, unnest(range(depth + 1)) AS top FROM nodes LEFT JOIN children USING (prefix)) GROUP BY 1
    )
    SELECT node.conv_id, node.depth, parent.conv_id AS parent_conv_id, node.n_convs,
           coalesce(n_children, 0) AS n_children, n_leaves, saved_tokens, sha256(coalesce(node.ends, '')) AS ends_sha256
    FROM nodes node JOIN subtrees USING (prefix) LEFT JOIN children USING (prefix)
         LEFT JOIN nodes parent ON node.depth = parent.depth + 1 AND parent.prefix = node.prefix[:node.depth - 1]
"""
