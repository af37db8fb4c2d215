"""Individual steps of the title and link jobs, each run over a full table for inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pageweave.operators import leagues, links, ordering, ranking, statistics, words
from pageweave.plans import file_jobs, shared_sql
from pageweave.plans.shared_sql import LEAGUE_CTES, LINKS_CTES, ROSTERS_CTES, WORDS_CTES
from pageweave.sources import text
from pageweave.sources.dataset import Dataset
from pageweave.sources.scratch import new_scratch_path

_MEMBERS = f"WITH {LINKS_CTES}, {LEAGUE_CTES}, {file_jobs.RANKED_MEMBERS}"
_WORD_STATISTICS = (
    f"WITH {WORDS_CTES}, summary AS ({shared_sql.statistics_sql('word_counts')})"
)


def _word_counts(
    spark: SparkSession, data_dir: str, keep_empty: bool = False
) -> DataFrame:
    data = Dataset(spark, data_dir)
    return words.count_words(data.titles, data.stop_words, keep_empty=keep_empty)


def scan_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the titles as text files, one record per line, including blank lines."""
    return text.read_lines(spark, Dataset(spark, data_dir).export_text("title_lines"))


SCAN_TEXT_LINES_SQL = "SELECT line FROM title_lines WHERE line IS NOT NULL"


def load_side_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all users' league files as one list of distinct pages."""
    return text.read_league(
        spark, Dataset(spark, data_dir).export_text("league_rosters")
    )


LOAD_SIDE_LIST_SQL = f"WITH {ROSTERS_CTES} SELECT DISTINCT page FROM rosters"


def write_key_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the word counts as unquoted `word<TAB>cnt` lines, and return the raw lines."""
    output_path = new_scratch_path(spark, "word_counts")
    text.write_key_value(
        _word_counts(spark, data_dir, keep_empty=True), output_path, "word"
    )
    return text.read_lines(spark, output_path)


WRITE_KEY_VALUE_SQL = f"""
WITH {WORDS_CTES} SELECT concat(word, chr(9), count(*)) AS line FROM unstopped GROUP BY word"""


def write_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the orphan page IDs, one per line, and return the raw lines."""
    output_path = new_scratch_path(spark, "orphans")
    text.write_keys(filter_zero_count(spark, data_dir), output_path, "page")
    return text.read_lines(spark, output_path)


WRITE_KEYS_SQL = (
    f"WITH {LINKS_CTES} SELECT page::VARCHAR AS line FROM degrees WHERE cnt = 0"
)


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize titles on the default delimiters, keeping leading and interior empty tokens."""
    return words.tokenize(Dataset(spark, data_dir).titles.select("line"))


TOKENIZE_SQL = f"WITH {WORDS_CTES} SELECT token FROM tokens"


def tokenize_custom_delimiters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize titles on spaces and `#` only, dropping empty tokens."""
    return words.tokenize(
        Dataset(spark, data_dir).titles.select("line"), " #", keep_empty=False
    )


TOKENIZE_CUSTOM_DELIMITERS_SQL = """
SELECT token FROM (SELECT unnest(string_split_regex(line, '[ #]')) AS token FROM title_lines)
WHERE token <> ''"""


def lowercase_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every token to lowercase."""
    return words.lowercase_tokens(tokenize(spark, data_dir))


LOWERCASE_TOKENS_SQL = f"WITH {WORDS_CTES} SELECT lower(token) AS word FROM tokens"


def drop_empty_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-empty lowercased tokens."""
    return words.drop_empty_tokens(lowercase_tokens(spark, data_dir))


DROP_EMPTY_TOKENS_SQL = f"{LOWERCASE_TOKENS_SQL} WHERE token <> ''"


def stopword_anti_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words from the lowercased tokens."""
    stop_words = Dataset(spark, data_dir).stop_words
    return words.remove_stop_words(lowercase_tokens(spark, data_dir), stop_words)


STOPWORD_ANTI_JOIN_SQL = f"WITH {WORDS_CTES} SELECT word FROM unstopped"


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each lowercased token, including stop words."""
    return statistics.count_by_key(lowercase_tokens(spark, data_dir), "word")


COUNT_BY_KEY_SQL = f"""
WITH {WORDS_CTES} SELECT lower(token) AS word, count(*) AS cnt FROM tokens GROUP BY ALL"""


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the full vocabulary by word in UTF-8 byte order."""
    return ordering.sort_by_key(_word_counts(spark, data_dir), "word")


SORT_BY_KEY_SQL = f"WITH {WORDS_CTES} SELECT word, cnt FROM word_counts ORDER BY word"


def sum_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum, minimum and maximum of all word counts."""
    summary = statistics.count_statistics(_word_counts(spark, data_dir))
    return summary.select("sum_cnt", "min_cnt", "max_cnt")


SUM_MIN_MAX_SQL = f"{_WORD_STATISTICS} SELECT sum_cnt, min_cnt, max_cnt FROM summary"


def integer_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean of all word counts, truncated to an integer."""
    return statistics.count_statistics(_word_counts(spark, data_dir)).select("mean_cnt")


INTEGER_MEAN_SQL = f"{_WORD_STATISTICS} SELECT mean_cnt FROM summary"


def integer_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the variance of all word counts about the integer mean, truncated to an integer."""
    return statistics.count_statistics(_word_counts(spark, data_dir)).select("var_cnt")


INTEGER_VARIANCE_SQL = f"{_WORD_STATISTICS} SELECT var_cnt FROM summary"


def unpivot_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the five word count statistics into `(stat, val)` rows."""
    summary = statistics.count_statistics(_word_counts(spark, data_dir))
    return statistics.unpivot_statistics(summary).drop("pos")


UNPIVOT_STATISTICS_SQL = f"""{_WORD_STATISTICS}
SELECT unnest(['Mean', 'Sum', 'Min', 'Max', 'Var']) AS stat,
       unnest([mean_cnt, sum_cnt, min_cnt, max_cnt, var_cnt]) AS val
FROM summary"""


def explode_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the adjacency lists into one row per link, including duplicates and self-links."""
    return links.explode_links(Dataset(spark, data_dir).adjacency)


EXPLODE_LINKS_SQL = f"WITH {LINKS_CTES} SELECT src, dst FROM links"


def union_page_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per page occurrence, with weight 0 for a source and 1 for a target."""
    return links.explode_page_mentions(Dataset(spark, data_dir).adjacency).select(
        "page", "w"
    )


UNION_PAGE_WEIGHTS_SQL = f"""
WITH {LINKS_CTES} SELECT page, 0::BIGINT AS w FROM adjacency UNION ALL SELECT dst, 1 FROM links"""


def filter_zero_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages with an in-degree of zero."""
    return links.filter_zero_count(links.in_degree(Dataset(spark, data_dir).adjacency))


FILTER_ZERO_COUNT_SQL = f"WITH {LINKS_CTES} SELECT page, cnt FROM degrees WHERE cnt = 0"


def top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 pages by in-degree, sorted ascending; ties favor the larger page ID."""
    top_pages = ranking.top_n(
        links.in_degree(Dataset(spark, data_dir).adjacency), 100, "page"
    )
    return ordering.sort_by_count(top_pages, "page")


TOP_N_SQL = f"WITH {LINKS_CTES} SELECT page, cnt FROM degrees ORDER BY cnt DESC, page DESC LIMIT 100"


def league_semi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the in-degree of each league member."""
    data = Dataset(spark, data_dir)
    return leagues.member_in_links(data.adjacency, data.league)


LEAGUE_SEMI_JOIN_SQL = f"{_MEMBERS} SELECT page, cnt FROM members"


def distinct_count_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct in-degree values in the league."""
    return ranking.distinct_count_levels(league_semi_join(spark, data_dir))


DISTINCT_COUNT_LEVELS_SQL = (
    f"{_MEMBERS} SELECT count(DISTINCT cnt) AS levels FROM members"
)


def competition_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each league member's in-degree and rank (the number of members with a lower one)."""
    return leagues.rank_league(league_semi_join(spark, data_dir))


COMPETITION_RANK_SQL = f"{_MEMBERS} SELECT page, cnt, league_rank FROM ranked"


def competition_rank_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank league members using the legacy ranking found in older league files."""
    return leagues.rank_league(league_semi_join(spark, data_dir), as_written=True).drop(
        "cnt"
    )


COMPETITION_RANK_AS_WRITTEN_SQL = file_jobs.POPULARITY_LEAGUE_AS_WRITTEN_SQL
