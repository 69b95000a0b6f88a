"""Detect license notices in a text by TF-IDF cosine similarity to templates.

The text is split into segments at line breaks, sentence ends and block comment delimiters. A passage
is any run of consecutive segments. A passage is pruned only if an upper bound proves that it scores
below the threshold or no higher than the best match so far.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import regex

from cinelake.llm.batches import lengths_to_offsets, ranges

_TERM_PATTERN = r"\p{L}+|[0-9]+(?:\.[0-9]+)?"
_TOKEN_PATTERN = regex.compile(
    _TERM_PATTERN + r'|[.!?](?=\s)|[\n\r]|/\*|\*/|<!--|-->|"""'
)
# Faster equivalent of _TOKEN_PATTERN for ASCII text.
_ASCII_TOKEN_PATTERN = re.compile(_TOKEN_PATTERN.pattern.replace(r"\p{L}", "[a-z]"))
_BOUNDARY_TOKENS = frozenset(
    (".", "!", "?", "\n", "\r", "/*", "*/", "<!--", "-->", '"""')
)
# Any term that is not a stop word is a keyword.
_STOP_WORDS = frozenset(
    "a an and are as at be by for from in is it of on or that the this to version with work".split()
)
_DECIMALS = 9
# Long texts are matched against batches of templates to limit each array to about this many cells.
_MAX_MATRIX_CELLS = 1_000_000


class Notice(NamedTuple):
    """A license match covering the terms from `start` (inclusive) to `end` (exclusive)."""

    license: str
    similarity: float
    start: int
    end: int

    def outdoes(self, other: Notice) -> bool:
        """Return whether this notice scores higher than `other` and overlaps at least half of its terms."""
        overlap = min(self.end, other.end) - max(self.start, other.start)
        return (
            self.similarity > other.similarity
            and 2 * overlap >= other.end - other.start
        )


class TemplateIndex:
    """Inverted index over (license, template) pairs, with each term's IDF and L2-normalized TF-IDF weights."""

    def __init__(self, templates: Iterable[tuple[str | None, str | None]]):
        pairs = sorted(
            {(name, template or "") for name, template in templates if name is not None}
        )
        self.licenses = [name for name, _ in pairs]
        postings = defaultdict(list)
        for template, (_, text) in enumerate(pairs):
            for term, count in Counter(extract_terms(text)).items():
                postings[term].append((template, count))
        self.codes = {term: code for code, term in enumerate(postings)}
        # The last entry of each array below represents out-of-vocabulary terms.
        doc_freqs = [
            *(
                len({self.licenses[template] for template, _ in entries})
                for entries in postings.values()
            ),
            1,
        ]
        self.is_keyword = np.array(
            [*(term not in _STOP_WORDS for term in postings), False]
        )
        n_licenses = len(set(self.licenses))
        self.rarities = np.log1p(n_licenses / np.array(doc_freqs))
        is_word = np.array([*(term.isalpha() for term in postings), False])
        self.is_distinctive = (
            self.is_keyword & is_word & (2 * np.array(doc_freqs) <= n_licenses)
        )

        self.sizes = np.array([len(entries) for entries in postings.values()], int)
        self.offsets = lengths_to_offsets(self.sizes)
        self.templates, counts = (
            np.array([entry for entries in postings.values() for entry in entries], int)
            .reshape(-1, 2)
            .T
        )
        weights = _sublinear_tf(counts) * np.repeat(self.rarities[:-1], self.sizes)
        self.units = (
            weights / np.sqrt(self._sums(self.templates, weights**2))[self.templates]
        )
        self.n_keywords = self._sums(
            self.templates, np.repeat(self.is_keyword[:-1], self.sizes)
        )
        self.has_distinctive = (
            self._sums(self.templates, np.repeat(self.is_distinctive[:-1], self.sizes))
            > 0
        )

    def cosines(self, terms: Iterable[str]) -> np.ndarray:
        """Return the cosine similarity of a passage to each template."""
        counts = Counter(terms)
        codes = self.encode(counts)
        weights = (
            _sublinear_tf(np.array(list(counts.values()), int)) * self.rarities[codes]
        )
        positions, templates, template_weights = self.postings(codes)
        return self._sums(
            templates,
            weights[positions] * template_weights / np.sqrt(np.sum(weights**2)),
        ).round(_DECIMALS)

    def notice(
        self, text: str, min_similarity: float, min_keywords: int
    ) -> Notice | None:
        """Return the longest notice in `text`, or None if there is no match.

        A notice must contain `min_keywords` of its template's keywords, or all of them if the template has fewer.
        """
        tokens = _tokenize(text)
        n_required = np.minimum(self.n_keywords, min_keywords)
        codes = np.sort(self.encode(self.codes.keys() & tokens))
        positions, templates, template_weights = self.postings(codes)
        # By Cauchy-Schwarz, the cosine is at most the norm of the template's unit vector over the shared terms.
        upper_bounds = np.sqrt(self._sums(templates, template_weights**2)).round(
            _DECIMALS
        )
        has_min_keywords = (
            self._sums(templates, self.is_keyword[codes[positions]]) >= n_required
        )
        candidates = np.flatnonzero(
            (upper_bounds > 0) & (upper_bounds >= min_similarity) & has_min_keywords
        )
        if not len(candidates):
            return None

        passages, notices = Passages(self, tokens), []
        for template, similarity, start, end in passages.closest(
            candidates, n_required, min_similarity
        ):
            cosines = self.cosines(passages.terms[start:end])
            if cosines[template] == cosines.max():
                notices.append(Notice(self.licenses[template], similarity, start, end))
        unsuppressed = [
            notice
            for notice in notices
            if not any(other.outdoes(notice) for other in notices)
        ]
        return min(
            unsuppressed,
            key=lambda n: (n.start - n.end, -n.similarity, n.license),
            default=None,
        )

    def encode(self, terms: Iterable[str]) -> np.ndarray:
        """Map each term to its integer code, or -1 if it is out of vocabulary."""
        return np.array([self.codes.get(term, -1) for term in terms], int)

    def postings(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (position in `codes`, template, normalized weight) for every posting of the given terms."""
        positions = np.flatnonzero(codes >= 0)
        sizes = self.sizes[codes[positions]]
        entries = ranges(self.offsets[codes[positions]], sizes)
        return np.repeat(positions, sizes), self.templates[entries], self.units[entries]

    def _sums(self, templates: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(templates, values, len(self.licenses))


class Passages:
    """Searchable passages of a text with at least one term. Segment i is `terms[offsets[i]:offsets[i + 1]]`."""

    def __init__(self, index: TemplateIndex, tokens: list[str]):
        self.index = index
        self.terms = [token for token in tokens if token not in _BOUNDARY_TOKENS]
        boundaries = np.flatnonzero([token in _BOUNDARY_TOKENS for token in tokens])
        self.offsets = np.unique(
            np.concatenate(
                [[0], boundaries - np.arange(len(boundaries)), [len(self.terms)]]
            )
        )
        vocabulary = {}
        self.words = np.array(
            [vocabulary.setdefault(term, len(vocabulary)) for term in self.terms]
        )
        self.codes = index.encode(vocabulary)
        self.rarities = index.rarities[self.codes][self.words]
        self.is_keyword = index.is_keyword[self.codes][self.words]
        self.is_distinctive = index.is_distinctive[self.codes][self.words]

    def closest(
        self, templates: np.ndarray, n_required: np.ndarray, min_similarity: float
    ) -> Iterator[tuple[int, float, int, int]]:
        """Yield (template, similarity, start, end) for each template's best passage that reaches `min_similarity`.

        A passage must share `n_required[template]` keywords with the template. Unless that is zero, one must be
        distinctive if the template has any such keyword: non-numeric and in at most half of the licenses.
        """
        positions, template_ids, template_weights = self.index.postings(self.codes)
        batch_size = max(1, _MAX_MATRIX_CELLS // len(self.terms))
        for batch in np.split(templates, range(batch_size, len(templates), batch_size)):
            in_batch = np.isin(template_ids, batch)
            vectors = np.zeros((len(batch), len(self.codes)))
            vectors[
                np.searchsorted(batch, template_ids[in_batch]), positions[in_batch]
            ] = template_weights[in_batch]
            needs_distinctive = (n_required[batch] > 0) & self.index.has_distinctive[
                batch
            ]
            best_scores, spans = self._search(
                vectors[:, self.words],
                n_required[batch],
                needs_distinctive,
                min_similarity,
            )
            yield from (
                match
                for match in zip(
                    batch.tolist(), best_scores.tolist(), *spans.T.tolist()
                )
                if match[1] > 0
            )

    def _search(
        self,
        template_weights: np.ndarray,
        n_required: np.ndarray,
        needs_distinctive: np.ndarray,
        min_similarity: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find each template's best score and span by branch and bound.

        Each branch covers passages that start in segments `first` to `last` and end before `stop`. Extending
        a passage never decreases its norm or its dot product with a template. So for a fixed end, the dot
        product from `first` divided by the norm from `last` is an upper bound on the branch's cosines.
        """
        best_scores = np.zeros(len(template_weights))
        spans = np.zeros((len(template_weights), 2), int)
        n_segments = len(self.offsets) - 1
        stack = [(0, n_segments - 1, n_segments, np.arange(len(template_weights)))]
        while stack:
            first, last, stop, active = stack.pop()
            span = slice(self.offsets[first], self.offsets[stop])
            weight_deltas, is_new, norms = self._growth(first, stop)
            span_weights = template_weights[active, span]
            n_keywords = self._running(
                (span_weights > 0) & is_new & self.is_keyword[span], first, stop
            )
            n_distinctive = self._running(
                (span_weights > 0) & self.is_distinctive[span], first, stop
            )
            is_eligible = (n_keywords >= n_required[active, None]) & (
                n_distinctive >= needs_distinctive[active, None]
            )
            dot_products = (
                self._running(span_weights * weight_deltas, first, stop) * is_eligible
            )

            cosines = (dot_products / norms).round(_DECIMALS)
            max_cosines = cosines.max(axis=1)
            is_better = (max_cosines >= min_similarity) & (
                max_cosines > best_scores[active]
            )
            best_scores[active[is_better]] = max_cosines[is_better]
            spans[active[is_better], 0] = span.start
            spans[active[is_better], 1] = self.offsets[
                first + 1 + cosines[is_better].argmax(axis=1)
            ]
            if first == last:
                continue

            upper_bounds = np.sqrt(
                self._running(span_weights**2 * is_new, first, stop)
            ) * (dot_products > 0)
            tail = np.s_[:, last - first :]
            upper_bounds[tail] = np.minimum(
                upper_bounds[tail], dot_products[tail] / self._growth(last, stop)[2]
            )
            upper_bounds = upper_bounds.round(_DECIMALS)
            can_improve = (upper_bounds >= min_similarity) & (
                upper_bounds > best_scores[active, None]
            )
            if can_improve.any():
                stop = first + 1 + np.flatnonzero(can_improve.any(axis=0))[-1]
                last = min(last, stop - 1)
                middle = (first + last + 1) // 2
                halves = (middle + 1, last), (first + 1, middle)
                stack += [
                    (low, high, stop, active[can_improve.any(axis=1)])
                    for low, high in halves
                    if low <= high
                ]
        return best_scores, spans

    def _growth(
        self, first: int, stop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-term weight deltas, first-occurrence flags and per-segment running norms from segment `first`."""
        span = slice(self.offsets[first], self.offsets[stop])
        order = np.argsort(self.words[span], kind="stable")
        sorted_words = self.words[span][order]
        prior_counts = np.empty_like(order)
        prior_counts[order] = np.arange(len(order)) - np.searchsorted(
            sorted_words, sorted_words
        )
        old_weights = _sublinear_tf(prior_counts) * self.rarities[span]
        new_weights = _sublinear_tf(prior_counts + 1) * self.rarities[span]
        return (
            new_weights - old_weights,
            prior_counts == 0,
            np.sqrt(self._running(new_weights**2 - old_weights**2, first, stop)),
        )

    def _running(self, values: np.ndarray, first: int, stop: int) -> np.ndarray:
        """Return the cumulative sum of per-term values at the end of each segment, starting at segment `first`."""
        return np.add.reduceat(
            values, self.offsets[first:stop] - self.offsets[first], axis=-1
        ).cumsum(axis=-1)


def extract_terms(text: str) -> list[str]:
    """Return the lowercased words and numbers in `text`."""
    return [token for token in _tokenize(text) if token not in _BOUNDARY_TOKENS]


def _tokenize(text: str) -> list[str]:
    return (_ASCII_TOKEN_PATTERN if text.isascii() else _TOKEN_PATTERN).findall(
        text.lower().replace("licence", "license")
    )


def _sublinear_tf(counts: np.ndarray) -> np.ndarray:
    return (counts > 0) + np.log(np.maximum(counts, 1))
