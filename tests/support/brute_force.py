"""Brute-force reference implementations of graph algorithms, suitable for small graphs."""

import re
from collections import Counter, defaultdict

import numpy as np

from tests.support.datasets import MAX_ID, MIN_ID, read_rows


def parse_link_line(line):
    """Parse a link line into (source, targets), or return None if it is malformed."""
    if line is None:
        return None
    first, *rest = line.rstrip(" ").split(" ")
    fields = [first.replace(":", ""), *rest]
    if all(
        re.fullmatch("[+-]?[0-9]+", text) and MIN_ID <= int(text) <= MAX_ID
        for text in fields
    ):
        return int(fields[0]), [int(text) for text in rest]
    return None


def shortest_distances(start, adjacency):
    """Return the hop count from `start` to each reachable page, using breadth-first search."""
    distances, queue = {start: 0}, [start]
    for page in queue:
        for neighbour in adjacency[page]:
            if neighbour not in distances:
                distances[neighbour] = distances[page] + 1
                queue.append(neighbour)
    return distances


class ReferenceGraph:
    """An in-memory graph built from (source, targets) pairs."""

    def __init__(self, adjacency):
        self.adjacency = adjacency
        self.listings = [(src, dst) for src, targets in adjacency for dst in targets]
        self.pages = sorted(
            {src for src, _ in adjacency} | {dst for _, dst in self.listings}
        )
        self.in_links = Counter(dst for _, dst in self.listings)
        self.targets = defaultdict(set)
        self.sources = defaultdict(set)
        for src, dst in self.listings:
            self.targets[src].add(dst)
            self.sources[dst].add(src)
        self.neighbours = {
            p: (self.targets[p] | self.sources[p]) - {p} for p in self.pages
        }
        self.centre = max(
            self.pages, key=lambda page: (self.in_links[page], page), default=None
        )

    @classmethod
    def of_dataset(cls, folder):
        parsed = (
            parse_link_line(line) for _, _, line in read_rows(folder, "link_lines")
        )
        return cls([line for line in parsed if line])

    def _matrix(self):
        index = {page: i for i, page in enumerate(self.pages)}
        counts = np.zeros((len(index), len(index)))
        for src, dst in self.listings:
            counts[index[src], index[dst]] += 1
        return counts

    def _walk(self, restart):
        counts = self._matrix()
        out_degrees = counts.sum(axis=1, keepdims=True)
        return 0.85 * np.where(
            out_degrees > 0, counts / np.maximum(out_degrees, 1), restart
        )

    def page_rank(self):
        uniform = np.ones(len(self.pages)) / max(len(self.pages), 1)
        scores = np.linalg.solve(
            np.eye(len(uniform)) - self._walk(uniform).T, 0.15 * uniform
        )
        return dict(zip(self.pages, scores))

    def league_page_rank(self, league):
        is_member = np.array([page in league for page in self.pages])
        if not is_member.any():
            return {}
        scores = restart = is_member / is_member.sum()
        for _ in range(20):
            scores = scores @ self._walk(restart) + 0.15 * restart
        return dict(zip(self.pages, scores))

    def hubs_and_authorities(self):
        links = self._matrix() > 0
        hubs = np.ones(len(self.pages))
        for _ in range(10):
            authorities = hubs @ links
            authorities /= authorities.sum() or 1
            hubs = links @ authorities
            hubs /= hubs.sum() or 1
        return dict(zip(self.pages, hubs)), dict(zip(self.pages, authorities))

    def weak_component(self, page):
        return set(shortest_distances(page, self.neighbours))

    def strong_component(self, page):
        return set(shortest_distances(page, self.targets)) & set(
            shortest_distances(page, self.sources)
        )

    def orphan_waves(self):
        remaining, waves = set(self.pages), {}
        while orphans := {
            page for page in remaining if not self.sources[page] & remaining
        }:
            waves |= dict.fromkeys(orphans, max(waves.values(), default=0) + 1)
            remaining -= orphans
        return waves

    def core_numbers(self):
        remaining, cores, k = set(self.pages), {}, 0
        while remaining:
            pruned = {
                page
                for page in remaining
                if len(self.neighbours[page] & remaining) <= k
            }
            cores |= dict.fromkeys(pruned, k)
            remaining -= pruned
            k += not pruned
        return cores

    def triangles(self, page):
        neighbours = self.neighbours[page]
        return (
            sum(len(neighbours & self.neighbours[other]) for other in neighbours) // 2
        )

    def modularity(self, community):
        edge_labels = [
            (community[p], community[q]) for p in self.pages for q in self.neighbours[p]
        ]
        volumes = Counter(label for label, _ in edge_labels).values()
        total = len(edge_labels) or 1
        return sum(a == b for a, b in edge_labels) / total - sum(
            (v / total) ** 2 for v in volumes
        )

    def betweenness(self):
        totals = dict.fromkeys(self.pages, 0.0)
        for start in self.pages:
            distances = shortest_distances(start, self.targets)
            parents = {
                page: [
                    src
                    for src in self.sources[page]
                    if distances.get(src) == distance - 1
                ]
                for page, distance in distances.items()
            }
            n_paths, dependency = {}, Counter()
            for page in distances:
                n_paths[page] = sum(n_paths[parent] for parent in parents[page]) or 1
            for page in reversed(distances):
                for parent in parents[page]:
                    dependency[parent] += (
                        n_paths[parent] / n_paths[page] * (1 + dependency[page])
                    )
                totals[page] += dependency[page] if page != start else 0
        n_pairs = len(self.pages) * (len(self.pages) - 1) or 1
        return {page: total / n_pairs for page, total in totals.items()}
