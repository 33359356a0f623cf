"""Remove long repeated word sequences from a corpus using suffix automata built over reference shards.

The corpus is matched against itself: `segments` selects candidate segments and partitions them into shards. Text is
streamed through each shard's suffix automaton (Blumer et al., 1985) to compute matching statistics, and maximal
matches that meet the length threshold are removed.

Shards containing the most frequent passages are broadcast, up to a fixed size, and matched against every document.
The total size of all shards grows with the corpus, so each remaining shard stays in the task that built it and
receives only the segments that could match it.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame

from deedbook.llm.arrays import (
    SPANS_TYPE,
    Spans,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from deedbook.llm.frames import (
    Columns,
    map_partitions,
    broadcast_model,
    checkpoint_result,
)
from deedbook.llm.segments import (
    apply_spans,
    find_candidates,
    find_repeated_spans,
    iter_shards,
)
from deedbook.llm.texts import WordBatch

_RESULT_SCHEMA = (
    f"n_words long, n_removed long, removed_spans {SPANS_TYPE}, kept_text binary"
)


def remove_repeated_words(
    docs: DataFrame,
    min_words: int = 35,
    broadcast_words: int = 100_000,
    shard_bytes: int = 128 << 10,
    crowd: int = 128,
) -> DataFrame:
    """Remove every word covered by a sequence of `min_words` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared without normalisation. All occurrences are removed, including
    overlapping ones and repeats within one text; matches never span texts. Duplicate rows count as repeats. A null
    text has no words, and a text shorter than `min_words` keeps all its words. Adds `n_words`, `n_removed`,
    `removed_spans` (maximal half-open word ranges) and `kept_text` (the remaining words joined by single spaces).

    `broadcast_words` limits the total size of the broadcast shards, while `shard_bytes` and `crowd` limit the size
    of a single shard. These three settings do not affect the result.
    """
    automata: list[SuffixAutomaton] = []

    @checkpoint_result
    def find_spans(df: DataFrame) -> DataFrame:
        candidates = find_candidates(df, WordBatch, min_words, crowd, broadcast_words)
        automata.extend(_collect_automata(candidates.popular, shard_bytes))
        return find_repeated_spans(
            candidates, partial(_search_shard, min_words), shard_bytes
        )

    spans = find_spans(docs)
    deduplicated = apply_spans(
        docs,
        spans,
        partial(
            _remove_word_spans, broadcast_model(docs.sparkSession, automata), min_words
        ),
        _RESULT_SCHEMA,
    )
    return deduplicated.withColumn(
        "kept_text", deduplicated["kept_text"].cast("string")
    )


class SuffixAutomaton:
    """A suffix automaton over a shard's segments. A state is `repeated` if its substrings occur more than once."""

    def __init__(self, segments: WordBatch, copies: np.ndarray):
        self.vocabulary = segments.vocabulary
        symbols = np.insert(
            segments.ids, segments.offsets[1:], -1 - np.arange(len(copies))
        )
        duplicate_mask = np.repeat(copies > 1, segments.counts + 1)
        transitions = [{}]
        link = [-1]
        length = [0]
        repeated = [True]
        last = 0
        for symbol, is_duplicate in zip(symbols.tolist(), duplicate_mask.tolist()):
            state, last = last, len(transitions)
            transitions.append({})
            link.append(0)
            length.append(length[state] + 1)
            repeated.append(is_duplicate)
            while (
                state >= 0
                and (target := transitions[state].setdefault(symbol, last)) == last
            ):
                state = link[state]
            if state < 0:
                continue
            if length[target] == length[state] + 1:
                link[last], repeated[target] = target, True
                continue
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            link.append(link[target])
            length.append(length[state] + 1)
            repeated.append(True)
            link[target] = link[last] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = link[state]
        self.moves = transitions
        self.link = link
        self.length = length
        self.repeated = repeated

    def matching_statistics(self, symbols: list[int]) -> Iterator[int]:
        """For each position, yield the length of the longest substring ending there that is repeated in the shard."""
        transitions = self.moves
        link = self.link
        length = self.length
        repeated = self.repeated
        state = match_length = 0
        for symbol in symbols:
            while not ((target := transitions[state].get(symbol)) and repeated[target]):
                if not state:
                    break
                state = link[state]
                match_length = length[state]
            else:
                state, match_length = target, match_length + 1
            yield match_length

    def matches(
        self, ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, min_words: int
    ) -> tuple[np.ndarray, ...]:
        """Scan ranges of `ids` and return the start and end of each longest match of at least `min_words` words."""
        sequences = (ids[start:end].tolist() for start, end in zip(starts, ends))
        lengths = np.array(
            [
                length
                for sequence in sequences
                for length in self.matching_statistics(sequence)
            ],
            np.int64,
        )
        match_ends = concat_ranges(starts, ends - starts)[lengths >= min_words] + 1
        return match_ends - lengths[lengths >= min_words], match_ends


def _collect_automata(popular: DataFrame, shard_bytes: int) -> list[SuffixAutomaton]:
    """Build and collect the automata for the popular segments. Their total size is bounded, so one task is enough."""

    def build_automata(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard in iter_shards(batches, shard_bytes):
            yield {
                "automaton": [
                    cloudpickle.dumps(
                        SuffixAutomaton(
                            WordBatch(shard["text"]), shard["copies"].to_numpy()
                        )
                    )
                ]
            }

    serialised = map_partitions(
        popular.repartition(1).sortWithinPartitions("anchor"),
        build_automata,
        "automaton binary",
    )
    return [pickle.loads(row.automaton) for row in serialised.collect()]


def _search_shard(min_words: int, shard: pa.RecordBatch) -> Spans:
    """Match a shard's segments against its automaton, skipping those already known to be exact duplicates."""
    words = WordBatch(shard["text"])
    copies = shard["copies"].to_numpy()
    starts = words.offsets[:-1][copies == 1]
    ends = words.offsets[1:][copies == 1]
    return Spans(
        words.offsets,
        *SuffixAutomaton(words, copies).matches(words.ids, starts, ends, min_words),
    )


def _remove_word_spans(
    automata: Broadcast, min_words: int, texts: pa.Array, found: pa.ListArray
) -> Columns:
    words = WordBatch(texts)
    spans = Spans.from_column(words.offsets, found)
    for automaton in automata.value:
        # An out-of-vocabulary word resets the automaton, so only long runs of in-vocabulary words can match.
        ids = words.places_in(automaton.vocabulary)
        in_vocabulary = ids < len(automaton.vocabulary)
        runs = run_offsets(words.owners, in_vocabulary)
        is_candidate = in_vocabulary[runs[:-1]] & (np.diff(runs) >= min_words)
        spans = spans.union(
            *automaton.matches(
                ids, runs[:-1][is_candidate], runs[1:][is_candidate], min_words
            )
        )
    removed_counts = spans.covered()
    kept_words = list_array(
        lengths_to_offsets(words.counts - removed_counts),
        words.spellings.filter(spans.outside()),
    )
    return {
        "n_words": words.counts,
        "n_removed": removed_counts,
        "removed_spans": spans.to_column(),
        "kept_text": pc.binary_join(kept_words, pa.scalar(b" ", pa.large_binary())),
    }
