"""Shared common table expressions (CTEs) and helpers for the queries' reference SQL.

The reference statements are DuckDB SQL over a dataset's tables. They are written for clarity
rather than speed, and the tests compare each query's result with that of its reference SQL.
"""

from __future__ import annotations


def parse_integer_sql(expr: str) -> str:
    """Return SQL that parses `expr` as a 64-bit integer, or yields null if it is invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS BIGINT) END"


def with_ids_sql(table: str) -> str:
    """Return a subquery that adds the split `fields` and parsed `ids` to a table of link lines."""
    return f"""(
    SELECT *, list_transform(fields, lambda field: {parse_integer_sql("field")}) AS ids
    FROM (SELECT *, list_transform(string_split(rtrim(line, ' '), ' '),
                                   lambda f, i: if(i = 1, replace(f, ':', ''), f)) AS fields
          FROM {table}))"""


def statistics_sql(table: str, group_cols: str = "") -> str:
    """Return SQL for the integer statistics of `cnt`, grouped by comma-separated `group_cols`."""
    select_prefix, partition_clause = (
        (f"{group_cols},", f"PARTITION BY {group_cols}") if group_cols else ("", "")
    )
    return f"""
    SELECT {select_prefix} count(*) AS n_counts, sum(cnt)::BIGINT AS sum_cnt, min(cnt) AS min_cnt,
           max(cnt) AS max_cnt, max(mean)::BIGINT AS mean_cnt,
           (sum((cnt - mean) * (cnt - mean)) // count(*))::BIGINT AS var_cnt
    FROM (SELECT *, sum(cnt) OVER ({partition_clause}) // count(*) OVER ({partition_clause}) AS mean
          FROM {table})
    GROUP BY ALL"""


DELIMITER_PATTERN = r"[ \t,;.?!\-:@\[\](){}_*/]"

WORDS_CTES = f"""
stop_list AS (SELECT word FROM stop_words WHERE word <> ''),
titles AS (SELECT DISTINCT page_id, site, line, created_at FROM title_lines),
tokens AS (
    SELECT page_id, site, unnest(string_split_regex(trimmed, '{DELIMITER_PATTERN}')) AS token
    FROM (SELECT *, regexp_replace(line, '{DELIMITER_PATTERN}+$', '') AS trimmed FROM title_lines)
    WHERE line = '' OR trimmed <> ''),
unstopped AS (
    SELECT page_id, site, lower(token) AS word FROM tokens
    WHERE lower(token) NOT IN (SELECT word FROM stop_list)),
words AS (SELECT * FROM unstopped WHERE word <> ''),
word_counts AS (SELECT word, count(*) AS cnt FROM words GROUP BY word),
page_words AS (
    SELECT * FROM (
        SELECT page_id, site, created_at, lower(unnest(parts)) AS word,
               generate_subscripts(parts, 1) AS place
        FROM (SELECT *, list_filter(string_split_regex(line, '{DELIMITER_PATTERN}'), lambda t: t <> '')
                        AS parts FROM titles))
    WHERE word NOT IN (SELECT word FROM stop_list))"""

LINKS_CTES = f"""
adjacency AS (
    SELECT line_id, ids[1] AS page, ids[2:] AS links FROM {with_ids_sql("link_lines")}
    WHERE list_count(ids) = len(ids)),
links AS (SELECT page AS src, unnest(links) AS dst FROM adjacency),
edges AS (SELECT src, dst, count(*) AS cnt FROM links GROUP BY ALL),
graph_pages AS (SELECT page FROM adjacency UNION SELECT dst FROM links),
degrees AS (
    SELECT page, count(dst) AS cnt FROM graph_pages LEFT JOIN links ON dst = page GROUP BY page)"""

LEAGUE_CTES = f"""
league AS (
    SELECT DISTINCT page FROM (SELECT {parse_integer_sql("line")} AS page FROM league_lines)
    WHERE page IS NOT NULL)"""

ROSTERS_CTES = f"""
roster_lines AS (SELECT league_id, {parse_integer_sql("line")} AS page FROM league_rosters),
rosters AS (SELECT DISTINCT * FROM roster_lines WHERE page IS NOT NULL)"""

SAVED_COUNTS_CTES = f"""
saved AS (
    SELECT * FROM (
        SELECT run_id, key_kind,
               if(key_kind = 'page', ({parse_integer_sql("head")})::VARCHAR, head) AS item,
               {parse_integer_sql("tail")} AS cnt
        FROM (SELECT *, left(line, instr(line, chr(9)) - 1) AS head,
                     substr(line, instr(line, chr(9)) + 1) AS tail
              FROM count_lines WHERE contains(line, chr(9))))
    WHERE item IS NOT NULL AND cnt IS NOT NULL)"""

# Must come after LINKS_CTES, which defines `adjacency`.
RECRAWLS_CTES = f"""
latest AS (
    SELECT ids[1] AS page, ids[2:] AS links, fetch_id FROM {with_ids_sql("recrawl_lines")}
    WHERE list_count(ids) = len(ids) AND fetched_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ids[1] ORDER BY fetched_at DESC, fetch_id DESC) = 1),
new_adjacency AS (
    SELECT page, links FROM latest
    UNION ALL SELECT page, links FROM adjacency ANTI JOIN latest USING (page)),
new_links AS (SELECT page AS src, unnest(links) AS dst FROM new_adjacency),
new_degrees AS (
    SELECT page, count(dst) AS cnt
    FROM (SELECT page FROM new_adjacency UNION SELECT dst FROM new_links)
    LEFT JOIN new_links ON dst = page GROUP BY page)"""

EDITS_CTES = """
edits AS (
    SELECT DISTINCT edit_id, src, dst, edit_kind = 'add' AS is_add,
           make_timestamp(epoch_us(edited_at)) AS edited_at
    FROM link_edits
    WHERE src IS NOT NULL AND dst IS NOT NULL AND edited_at IS NOT NULL
      AND edit_kind IN ('add', 'remove'))"""


def utc_timestamp_sql(expr: str) -> str:
    """Return SQL converting `expr` to a naive UTC timestamp, regardless of connection time zone."""
    return f"make_timestamp(epoch_us({expr}))"
