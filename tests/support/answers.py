"""Plain Python reference implementations of the reports. Each one returns its expected rows."""

import math
import re
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, pairwise

import numpy as np

from tests.support.brute_force import ReferenceGraph, parse_link_line
from tests.support.datasets import MAX_ID, MIN_ID, read_rows


def parse_integer(text):
    is_integer = (
        re.fullmatch("[+-]?[0-9]+", text or "") and MIN_ID <= int(text) <= MAX_ID
    )
    return int(text) if is_integer else None


def tokens(line, delimiters=" \t,;.?!-:@[](){}_*/"):
    normalized = (line or "").translate(
        {ord(delimiter): "\n" for delimiter in delimiters}
    )
    return [token.lower() for token in normalized.split("\n") if token]


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def top_ten(counts):
    """Return (key, count, rank) for the ten highest counts, breaking ties by descending key."""
    ranked = sorted(counts, key=lambda key: (counts[key], key), reverse=True)[:10]
    return [(key, counts[key], rank) for rank, key in enumerate(ranked, 1)]


def competition_ranks(counts):
    ascending = sorted(counts.values())
    return {key: ascending.index(count) for key, count in counts.items()}


def mean_and_variance(values):
    mean = sum(values) // len(values)
    return mean, sum((value - mean) ** 2 for value in values) // len(values)


def week_start(timestamp):
    return timestamp.date() - timedelta(timestamp.weekday())


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


class _InMemoryDataset:
    """A dataset loaded into Python collections."""

    def __init__(self, folder):
        self.rows = lambda table_name: read_rows(folder, table_name)
        self.title_rows = self.rows("title_lines")
        self.stop = Counter(word for (word,) in self.rows("stop_words") if word)
        self.site, self.line, self.created = (
            {row[0]: row[column] for row in self.title_rows} for column in (1, 2, 3)
        )
        self.placed = {page: self.place(line) for page, line in self.line.items()}
        self.words = {
            page: list(by_position.values())
            for page, by_position in self.placed.items()
        }
        self.uses = [
            (row[1], word) for row in self.title_rows for word in self.words[row[0]]
        ]
        self.word_counts = Counter(word for _, word in self.uses)
        self.pages_with = group_by_key(
            (w, page) for page in self.words for w in set(self.words[page])
        )

        self.graph = ReferenceGraph.of_dataset(folder)
        self.n_lines = Counter(src for src, _ in self.graph.adjacency)
        fetches = sorted(
            {
                (ts, line_id, line or "")
                for line_id, line, ts, _ in self.rows("recrawl_lines")
                if ts
            }
        )
        latest = dict(filter(None, (parse_link_line(line) for *_, line in fetches)))
        unchanged = [line for line in self.graph.adjacency if line[0] not in latest]
        self.recrawled = ReferenceGraph([*unchanged, *latest.items()])
        self.league = {parse_integer(line) for (line,) in self.rows("league_lines")} - {
            None
        }
        self.rosters = group_by_key(
            (key, parse_integer(line)) for key, line in self.rows("league_rosters")
        )
        self.edits = sorted(
            {
                (ts, edit_id, (src, dst), kind == "add")
                for edit_id, src, dst, kind, ts, _ in self.rows("link_edits")
                if None not in (src, dst, ts) and kind in ("add", "remove")
            }
        )
        self.runs = defaultdict(Counter)
        for run, kind, line in self.rows("count_lines"):
            key, _, count = (line or "").partition("\t")
            key = parse_integer(key) if kind == "page" else key
            if None not in (key, parse_integer(count)):
                self.runs[kind, run][key] += parse_integer(count)

    def place(self, line):
        return {
            pos: word
            for pos, word in enumerate(tokens(line), 1)
            if word not in self.stop
        }

    def members(self, league, graph):
        return {
            page: graph.in_links[page]
            for page in set(self.rosters[league]) & {*graph.pages}
        }

    def most_linked(self, pages):
        page = max(pages, key=lambda page: (self.graph.in_links[page], page))
        return page, self.graph.in_links[page]


class ExpectedReports(_InMemoryDataset):
    """Expected report rows, with one method per report, named after its query."""

    def title_count_custom_delimiters(self):
        for name, delimiters in self.rows("delimiter_sets"):
            counts = Counter(
                word for row in self.title_rows for word in tokens(row[2], delimiters)
            )
            yield from (
                (name, word, n) for word, n in counts.items() if word not in self.stop
            )

    def stop_list_audit(self):
        for word, n_entries in self.stop.items():
            pages = [
                row[0]
                for row in self.title_rows
                for token in tokens(row[2])
                if token == word
            ]
            yield word, n_entries, len(pages), len(set(pages))

    def top_titles_by_site(self):
        for site, words in group_by_key(self.uses).items():
            yield from ((site, *row) for row in top_ten(Counter(words)))

    def word_statistics_by_site(self):
        sites = [
            (False, site, Counter(words))
            for site, words in group_by_key(self.uses).items()
        ]
        for is_total, site, word_counts in [*sites, (True, None, self.word_counts)]:
            counts = word_counts.values()
            min_max = min(counts), max(counts)
            yield is_total, site, len(counts), sum(
                counts
            ), *min_max, *mean_and_variance(counts)

    def distinctive_words_by_site(self):
        pairs = [
            (s, word)
            for p, s in self.site.items()
            if s is not None
            for word in self.words[p]
        ]
        words = group_by_key(pairs)
        sites = group_by_key(pair[::-1] for pair in pairs)
        for (site, word), n in Counter(pairs).items():
            observed = n * len(pairs)
            expected = len(words[site]) * len(sites[word])
            if n >= 5 and observed >= 3 * expected:
                yield site, word, n, observed / expected, len(set(sites[word]))

    def rising_words_weekly(self):
        weeks = group_by_key(
            (week_start(ts), w)
            for p, ts in self.created.items()
            if ts
            for w in self.words[p]
        )
        for week, words in weeks.items():
            current, previous = Counter(words), Counter(weeks.get(week - timedelta(7)))
            yield from (
                (week, w, current[w], previous[w], rank)
                for w, _, rank in top_ten(current - previous)
            )

    def word_frequency_spectrum(self):
        counts = list(self.word_counts.values())
        for count in set(counts):
            frequent = [other for other in counts if other >= count]
            yield count, counts.count(count), len(frequent), sum(frequent) / sum(counts)

    def word_zipf_fit(self):
        y = np.log(sorted(self.word_counts.values(), reverse=True))
        x = np.log(np.arange(1, len(y) + 1))
        slope, intercept = np.polyfit(x, y, 1)
        yield len(y), -slope, intercept, np.corrcoef(x, y)[0, 1] ** 2

    def title_word_index(self):
        for page, by_position in self.placed.items():
            for word, positions in group_by_key(
                item[::-1] for item in by_position.items()
            ).items():
                yield word, page, positions, len(self.pages_with[word])

    def title_collocations(self):
        bigrams = [
            bigram for words in self.words.values() for bigram in pairwise(words)
        ]
        first_counts, second_counts = map(Counter, zip(*bigrams))
        for (first, second), n in Counter(bigrams).items():
            if n >= 5:
                yield first, second, n, n * len(bigrams) / (
                    first_counts[first] * second_counts[second]
                )

    def frequent_word_sets(self):
        frequent = {word for word, pages in self.pages_with.items() if len(pages) >= 3}
        baskets = [
            sorted(frequent.intersection(words)) for words in self.words.values()
        ]
        itemsets = Counter(
            s for words in baskets for size in (2, 3) for s in combinations(words, size)
        )
        min_support = max(3, len(baskets) / 5000)
        return [
            (" ".join(words), len(words), n)
            for words, n in itemsets.items()
            if n >= min_support
        ]

    def title_word_search(self):
        for request_id, kind, line in set(self.rows("search_requests")):
            terms = self.place(line)
            first_pos = min(terms, default=0)
            for page in self.pages_with.get(terms.get(first_pos), []):
                title = self.placed[page]
                matches = {
                    "words": lambda pos: {*terms.values()} <= {*title.values()},
                    "phrase": lambda pos: all(
                        title.get(pos + n - first_pos) == terms[n] for n in terms
                    ),
                }.get(kind, lambda pos: False)
                if starts := [
                    pos
                    for pos in title
                    if title[pos] == terms[first_pos] and matches(pos)
                ]:
                    yield request_id, page, min(starts)

    def search_spelling_suggestions(self):
        requests = set(self.rows("search_requests"))
        term_counts = Counter(
            word for *_, line in requests for word in set(self.place(line).values())
        )
        for word in term_counts.keys() - self.pages_with.keys():
            postings = self.pages_with.items()
            neg_distance, n_pages, best = max(
                (-edit_distance(word, w), len(p), w) for w, p in postings
            )
            suggestion = (
                (best, -neg_distance, n_pages)
                if neg_distance >= -2
                else (None, None, None)
            )
            yield word, term_counts[word], *suggestion

    def page_link_profile(self):
        graph = self.graph
        out_links = group_by_key(self.graph.listings)
        for page in graph.pages:
            outgoing = len(out_links[page]), len(graph.targets[page])
            incoming = graph.in_links[page], len(graph.sources[page])
            yield page, self.n_lines[page], *outgoing, *incoming, out_links[page].count(
                page
            )

    def dead_end_pages(self):
        return [
            (p, self.graph.in_links[p])
            for p in self.n_lines
            if self.graph.targets[p] <= {p}
        ]

    def wanted_pages(self):
        for page in set(self.graph.pages) - set(self.n_lines):
            yield page, self.graph.in_links[page], len(self.graph.sources[page])

    def mutual_links(self):
        counts = Counter(self.graph.listings)
        return [
            (a, b, counts[a, b], counts[b, a])
            for a, b in counts
            if a < b and counts[b, a]
        ]

    def in_degree_summary(self):
        counts = sorted(self.graph.in_links[page] for page in self.graph.pages)
        n, total = len(counts), sum(counts)
        percentiles = [
            counts[math.ceil(percent * n / 100) - 1] for percent in (50, 90, 99)
        ]
        gini = np.abs(np.subtract.outer(counts, counts)).sum() / (2 * n * total)
        yield n, total, counts[-1], *mean_and_variance(counts), *percentiles, gini

    def similar_link_lists(self):
        targets = self.graph.targets
        for a, b in combinations(
            sorted(page for page in self.n_lines if len(targets[page]) > 4), 2
        ):
            n_shared = len(targets[a] & targets[b])
            n_union = len(targets[a] | targets[b])
            if n_shared >= 5 and 2 * n_shared >= n_union:
                yield a, b, n_shared, n_shared / n_union

    def title_completions(self):
        titles, length = {
            page: " ".join(tokens(line)) for page, line in self.line.items()
        }, 1
        while titles:
            candidates = (page for page, text in titles.items() if len(text) >= length)
            groups = group_by_key((titles[page][:length], page) for page in candidates)
            for prefix, pages in groups.items():
                completions = top_ten(
                    {page: self.graph.in_links[page] for page in pages}
                )
                yield from ((prefix, *row) for row in completions)
            titles = {
                p: titles[p]
                for pages in groups.values()
                if len(pages) > 10
                for p in pages
            }
            length += 1

    def league_roster_audit(self):
        for league, lines in self.rosters.items():
            members = self.members(league, self.graph)
            page_ids = set(lines) - {None}
            n_malformed = lines.count(None)
            issues = (
                n_malformed,
                len(lines) - n_malformed - len(page_ids),
                len(page_ids) - len(members),
            )
            yield league, len(lines), *issues, len(members), len(set(members.values()))

    def all_league_ranks(self):
        for league in self.rosters:
            members = self.members(league, self.graph)
            yield from (
                (league, page, members[page], rank)
                for page, rank in competition_ranks(members).items()
            )

    def league_internal_ranks(self):
        sources = group_by_key(link[::-1] for link in self.graph.listings)
        for league in self.rosters:
            members = self.members(league, self.graph)
            internal = {
                page: sum(src in members for src in sources[page]) for page in members
            }
            for page, rank in competition_ranks(internal).items():
                yield league, page, internal[page], members[page] - internal[page], rank

    def league_related_pages(self):
        for page in self.league:
            cocited = [
                self.graph.targets[src] - {page} for src in self.graph.sources[page]
            ]
            yield from (
                (page, *row) for row in top_ten(sum(map(Counter, cocited), Counter()))
            )

    def league_rank_movement(self):
        for league in self.rosters:
            old, new = (
                competition_ranks(self.members(league, graph))
                for graph in (self.graph, self.recrawled)
            )
            for page in {*old, *new}:
                movement = (
                    new[page] - old[page] if page in old and page in new else None
                )
                yield league, page, old.get(page), new.get(page), movement

    def league_weekly_standings(self):
        for week in {week_start(ts) for ts, *_ in self.edits}:
            link_state = {
                link: is_add
                for ts, _, link, is_add in self.edits
                if week_start(ts) <= week
            }
            in_links = Counter(dst for (_, dst), is_add in link_state.items() if is_add)
            for page, rank in competition_ranks(
                {page: in_links[page] for page in self.league}
            ).items():
                yield week, page, in_links[page], rank

    def title_link_coverage(self):
        for page in {*self.line, *self.graph.pages}:
            has_title = self.line.get(page) is not None
            has_line = page in self.n_lines
            if not (has_title and has_line):
                yield page, has_title, has_line, self.graph.in_links[page] > 0

    def top_pages_by_site(self):
        for site, pages in group_by_key(
            item[::-1] for item in self.site.items()
        ).items():
            for page, *rest in top_ten(
                {page: self.graph.in_links[page] for page in pages}
            ):
                yield site, page, self.line[page], *rest

    def link_weighted_words(self):
        for word, pages in self.pages_with.items():
            in_links = sum(self.graph.in_links[page] for page in pages)
            yield word, len(pages), in_links, *self.most_linked(pages)

    def orphan_rate_report(self):
        groups = defaultdict(list)
        for page in self.n_lines:
            site = self.site.get(page)
            created = self.created.get(page)
            month = created and created.date().replace(day=1)
            grains = [
                ("site_month", site, month),
                ("site", site, None),
                ("month", None, month),
            ]
            for group in [*grains, ("total", None, None)]:
                groups[group].append(self.graph.in_links[page] == 0)
        return [
            (*key, len(flags), sum(flags), np.mean(flags))
            for key, flags in groups.items()
        ]

    def orphan_link_suggestions(self):
        in_links = self.graph.in_links
        candidates = {
            word: [p for p in pages if in_links[p]]
            for word, pages in self.pages_with.items()
        }
        for page in self.n_lines.keys() - in_links.keys():
            shared = [
                (-len(candidates[word]), word)
                for word in self.words.get(page, [])
                if candidates[word]
            ]
            word = max(shared)[1] if shared else None
            yield page, word, *(
                self.most_linked(candidates[word]) if shared else (None, None)
            )

    def site_link_matrix(self):
        get_site = self.site.get
        edges = self.graph.listings
        totals = Counter(get_site(src) for src, _ in edges)
        for pair, sources in group_by_key(
            ((get_site(a), get_site(b)), a) for a, b in edges
        ).items():
            yield *pair, len(sources), len(set(sources)), len(sources) / totals[pair[0]]

    def top_n_from_saved_counts(self):
        for (kind, run), totals in self.runs.items():
            top = top_ten({key: total for key, total in totals.items() if key != ""})
            yield from (
                (run, kind, str(key), n, len(top) + 1 - rank) for key, n, rank in top
            )

    def saved_run_comparison(self):
        for (prev_kind, prev_run), (kind, run) in pairwise(sorted(self.runs)):
            old, new = self.runs[prev_kind, prev_run], self.runs[kind, run]
            shared = old.keys() & new.keys()
            samples = [[totals[key] for key in shared] for totals in (old, new)]
            ranks = [
                [sorted(sample).index(n) + sample.count(n) / 2 for n in sample]
                for sample in samples
            ]
            has_variance = all(len(set(sample)) > 1 for sample in samples)
            key_counts = len(new) - len(shared), len(old) - len(shared), len(shared)
            n_changed = sum(old[key] != new[key] for key in shared)
            if prev_kind == kind:
                correlation = np.corrcoef(ranks)[0, 1] if has_variance else None
                yield prev_kind, run, prev_run, *key_counts, n_changed, correlation

    def recrawl_link_diff(self):
        old = Counter(self.graph.listings)
        new = Counter(self.recrawled.listings)
        for link in (old - new) + (new - old):
            kind = (
                "added"
                if not old[link]
                else "removed" if not new[link] else "recounted"
            )
            yield *link, old[link], new[link], kind

    def link_lifetimes(self):
        open_periods = {}
        for ts, edit_id, link, is_add in self.edits:
            if is_add:
                open_periods.setdefault(link, (edit_id, *link, ts))
            elif link in open_periods:
                yield *open_periods.pop(link), ts
        yield from ((*period, None) for period in open_periods.values())

    def dump_feed_reconciliation(self):
        dump_counts = Counter(self.graph.listings)
        latest_edits = {
            link: (is_add, edit_id, ts) for ts, edit_id, link, is_add in self.edits
        }
        for link in {*dump_counts, *latest_edits}:
            is_add, *edit = latest_edits.get(link, (None, None, None))
            mismatch = {True: "feed_only", False: "removed_in_feed", None: "dump_only"}[
                is_add
            ]
            if bool(is_add) != bool(dump_counts[link]):
                yield *link, mismatch, dump_counts[link], *edit

    def orphan_periods(self):
        edits_by_dst = group_by_key(
            (link[1], (ts, link, is_add)) for ts, _, link, is_add in self.edits
        )
        for page, created in self.created.items():
            period_start = None
            for as_of in sorted(
                {
                    created,
                    *(max(ts, created) for ts, *_ in edits_by_dst[page] if created),
                }
            ):
                link_state = {
                    link: is_add
                    for ts, link, is_add in edits_by_dst[page]
                    if as_of and ts <= as_of
                }
                if any(link_state.values()) and period_start:
                    yield page, period_start, as_of
                period_start = (
                    None if any(link_state.values()) else period_start or as_of
                )
            if period_start:
                yield page, period_start, None
