"""Group a host's pages into URL sections and detect text repeated on most pages of a section."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract,
    regexp_extract_all,
    transform,
    trim,
    xxhash64,
)

from pageweave.llm.arrays import (
    mix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)

# Guards against false positives: a host has many small sections, and in some of them a common
# sentence appears on most pages by chance.
STANDARD_ERRORS = 2
_EPSILON = 1e-9


def significance_threshold(
    fraction: float, n_pages: np.ndarray | int
) -> np.ndarray | float:
    """Return the page count needed to significantly exceed `fraction` of `n_pages`."""
    return (
        fraction * n_pages
        + STANDARD_ERRORS * (n_pages * fraction * (1 - fraction)) ** 0.5
        - _EPSILON
    )


def min_section_pages(fraction: float) -> float:
    """Return the smallest section size that can reach `significance_threshold` for `fraction`."""
    return STANDARD_ERRORS**2 * fraction / (1 - fraction) - _EPSILON


def url_section_hashes(url: Column, host: Column) -> Column:
    """Hash each parent directory of a URL path, e.g. `en` and `en/sport` for `/en/sport/1`."""
    pattern = r"(?i)^(?:[a-z][a-z0-9+.-]*:)?(?://)?[^/?#]*([^?#]*)"
    path = regexp_extract(trim(coalesce(url, lit(""))), pattern, 1)
    folders = regexp_extract_all(path, lit("/([^/]+)(?=/)"))
    return transform(
        folders, lambda _, level: xxhash64(host, F.slice(folders, 1, level + 1))
    )


class SectionRepeats:
    """Prefix occurrences in one slice, each paired with all of its page's `sections`.

    An occurrence is a page index within the slice and a prefix fingerprint. `fingerprints`
    identifies the distinct sections and (section, prefix) pairs, consistently across slices.
    """

    def __init__(
        self, sections: pa.ListArray, pages: np.ndarray, prefixes: np.ndarray
    ) -> None:
        depths = sections.value_lengths().to_numpy()
        self._sections = sections.flatten().to_numpy().view(np.uint64)
        self._offsets = lengths_to_offsets(depths)
        self._uses = lengths_to_segment_ids(depths[pages])
        self._members = concat_ranges(self._offsets[pages], depths[pages])
        pair_hashes = mix64(prefixes[self._uses] + self._sections[self._members])
        all_hashes = np.append(self._sections, pair_hashes)
        self.fingerprints, keys = np.unique(all_hashes, return_inverse=True)
        self._section_keys, self._pair_keys = np.split(keys, [len(self._sections)])

    def page_counts(self, pages: np.ndarray, levels: np.ndarray) -> np.ndarray:
        """Count the `pages` that have each fingerprint, using only their sections at `levels`."""
        base = len(self._sections)
        is_selected = np.zeros(base, bool)
        is_selected[self._offsets[pages] + levels] = True
        pairs = np.unique(
            (self._pair_keys * base + self._members)[is_selected[self._members]]
        )
        keys = np.append(self._section_keys[is_selected], pairs // base)
        return np.bincount(keys, minlength=len(self.fingerprints))

    def widespread(self, page_counts: np.ndarray, fraction: float) -> np.ndarray:
        """Return occurrences whose prefix is on significantly over `fraction` of a section's pages."""
        section_sizes = page_counts[self._section_keys[self._members]]
        return self._uses[
            page_counts[self._pair_keys]
            >= significance_threshold(fraction, section_sizes)
        ]
