"""Sample distinct SentencePiece segmentations for subword regularisation, and decode them.

Adding Gumbel noise to each segmentation's log-probability and taking the top k gives a sample without replacement
(Kool, van Hoof and Welling, 2019). A* search finds the top k without enumerating the rest. Its priority queue holds
disjoint sets of segmentations, each keyed by its maximum perturbed score. That score is Gumbel-distributed around the
log of the set's total probability, which the lattice computes exactly, so the search expands no unnecessary nodes.
"""

from __future__ import annotations

import heapq
import math
import random
from collections.abc import Callable
from functools import lru_cache
from itertools import count
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit, xxhash64

from tillbook.llm.lattice import UNIT_END, SampledPath, Lattice, PieceTrie
from tillbook.llm.ragged import (
    binary_array,
    get_utf8_buffers,
    list_array,
    lengths_to_offsets,
    parent_indices,
    struct_array,
)
from tillbook.llm.tasks import make_text_udf, ship_package

SAMPLES = 3

# A lattice and its sampled paths use about 80 times as much memory as the input text.
_SLICE_BYTES = 2**20
_SEGMENTATIONS_SCHEMA = """array<struct<
    piece_ids array<int>, log_probability double, perturbed double, log_inclusion double, round_trip boolean>>"""


def with_sampled_segmentations(
    docs: DataFrame,
    model_file: str,
    samples: int = SAMPLES,
    alpha: float = 1.0,
    key_col: str = "doc_id",
    seed: int = 0,
) -> DataFrame:
    """Add a ``segmentations`` column with ``samples`` distinct encodings of ``text``, or all if fewer exist.

    Each struct contains ``piece_ids``; ``log_probability``, computed with piece probabilities raised to ``alpha``;
    ``perturbed``, the score used for ordering; ``log_inclusion``, the log inclusion probability, for unbiased
    estimates by inverse probability weighting; and ``round_trip``, whether the IDs decode to the original text.

    The noise depends only on ``key_col`` and ``seed``, so sampling is deterministic across partitions, retries and
    duplicate rows. Null keys are treated like any other key. A null or empty text has one segmentation with no pieces.
    Long texts are encoded in full, using memory linear in their length. Empty input returns an empty DataFrame.
    """
    if samples < 1:
        raise ValueError("At least one sample is needed.")
    get_trie = _broadcast_pieces(docs.sparkSession, model_file)
    sample_udf = make_text_udf(
        docs.sparkSession,
        lambda *columns: _sample_segmentations(get_trie(), samples, alpha, *columns),
        _SEGMENTATIONS_SCHEMA,
        _SLICE_BYTES,
    )
    return docs.withColumn(
        "segmentations", sample_udf("text", xxhash64(key_col, lit(seed)))
    )


def decode_piece_ids(spark: SparkSession, piece_ids: Column, model_file: str) -> Column:
    """Decode an array of piece IDs to text, skipping null and control IDs. A null array decodes to null."""
    ship_package(spark)
    get_trie = _broadcast_pieces(spark, model_file)

    def decode(ids: pa.Array) -> pa.Array:
        texts = get_trie().decode(
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy()),
            ids.flatten(),
        )
        decoded_texts = [text.decode(errors="replace") for text in texts.to_pylist()]
        return pa.array(
            decoded_texts,
            pa.string(),
            mask=ids.is_null().to_numpy(zero_copy_only=False),
        )

    return arrow_udf(decode, "string")(piece_ids)


@lru_cache(maxsize=1)
def _load_pieces(model_bytes: bytes) -> PieceTrie:
    return PieceTrie(model_bytes)


def _broadcast_pieces(spark: SparkSession, model_file: str) -> Callable[[], PieceTrie]:
    broadcast_model = spark.sparkContext.broadcast(Path(model_file).read_bytes())
    return lambda: _load_pieces(broadcast_model.value)


def _sample_segmentations(
    trie: PieceTrie, samples: int, alpha: float, texts: pa.Array, keys: pa.Array
) -> pa.ListArray:
    lattice = Lattice(trie, texts, alpha)
    seeds = keys.to_numpy().view(np.uint64)
    sampled_paths = [
        lattice.draw(seeds + np.uint64(sample_idx)) for sample_idx in range(samples)
    ]
    results = [
        _SegmentationSearch(lattice, doc_idx, seed).best(sampled_paths)
        for doc_idx, seed in enumerate(seeds.tolist())
    ]
    row_offsets = lengths_to_offsets(list(map(len, results)))
    paths, log_probability, perturbed, log_inclusion = zip(
        *(result for row in results for result in row), strict=True
    )
    offsets = lengths_to_offsets(list(map(len, paths)))
    ids = np.concatenate(paths)
    segmentations = struct_array(
        piece_ids=list_array(offsets, ids),
        log_probability=np.array(log_probability),
        perturbed=np.array(perturbed),
        log_inclusion=np.array(log_inclusion),
        round_trip=pc.equal(
            trie.decode(offsets, ids),
            binary_array(*get_utf8_buffers(texts)).take(parent_indices(row_offsets)),
        ),
    )
    return list_array(row_offsets, segmentations)


class _Prefix(NamedTuple):
    """The set of segmentations that start with ``edges``."""

    edges: np.ndarray


class _PathDeviations(NamedTuple):
    """The set of segmentations that follow ``path`` for at least ``low`` edges and deviate before edge ``high``."""

    path: np.ndarray
    log_steps: np.ndarray
    low: int
    high: int


class _SegmentationSearch:
    """A* search over the segmentations of a single text."""

    def __init__(self, lattice: Lattice, text: int, seed: int) -> None:
        self._lattice = lattice
        self._text = text
        self._random = random.Random(seed)
        self._agenda: list[tuple[float, int, _Prefix | _PathDeviations]] = []
        self._arrivals = count()

    def best(
        self, sampled_paths: list[SampledPath]
    ) -> list[tuple[np.ndarray, float, float, float]]:
        """Return the top ``len(sampled_paths)`` segmentations as (IDs, log-probability, perturbed score, log-inclusion)."""
        results = []
        self._push(_Prefix(np.empty(0, np.int64)), 0.0, math.inf)
        while self._agenda and len(results) < len(sampled_paths):
            neg_score, _, subset = heapq.heappop(self._agenda)
            prefix = (
                subset.edges
                if isinstance(subset, _Prefix)
                else self._split(subset, -neg_score)
            )
            path = self._completed(prefix, sampled_paths[len(results)])
            edge_log_probs = self._lattice.log_probability.take(path)
            results.append(
                (self._lattice.piece.take(path), edge_log_probs.sum(), -neg_score)
            )
            self._push_departures(
                _PathDeviations(path, edge_log_probs, len(prefix), len(path)),
                -neg_score,
            )
        threshold = -self._agenda[0][0] if self._agenda else -math.inf
        return [
            (*result, _gumbel_log_survival(result[1] - threshold)) for result in results
        ]

    def _push(
        self,
        subset: _Prefix | _PathDeviations,
        log_probability: float,
        upper_bound: float,
    ) -> None:
        """Enqueue ``subset`` with a Gumbel score located at ``log_probability`` and truncated at ``upper_bound``."""
        score = log_probability - math.log(self._random.expovariate() or math.ulp(0))
        score = min(score, upper_bound) - math.log1p(
            math.exp(-abs(score - upper_bound))
        )
        heapq.heappush(self._agenda, (-score, next(self._arrivals), subset))

    def _push_departures(self, deviations: _PathDeviations, upper_bound: float) -> None:
        _, edge_log_probs, low, high = deviations
        if deviation_prob := -math.expm1(edge_log_probs[low:high].sum()):
            self._push(
                deviations,
                edge_log_probs[:low].sum().item() + math.log(deviation_prob),
                upper_bound,
            )

    def _split(self, deviations: _PathDeviations, score: float) -> np.ndarray:
        """Sample the prefix that attains the set's maximum score, and enqueue the remaining subsets."""
        path, edge_log_probs, low, high = deviations
        cum_surprisal = -edge_log_probs[low:high].cumsum()
        sampled_surprisal = -math.log1p(
            self._random.random() * math.expm1(-cum_surprisal[-1])
        )
        step = low + int(
            min(
                cum_surprisal.searchsorted(sampled_surprisal, "right"),
                cum_surprisal.searchsorted(cum_surprisal[-1]),
            )
        )
        path_edge = path.item(step)
        other_edges = [
            edge
            for edge in self._edges_from(self._lattice.source.item(path_edge))
            if edge != path_edge
        ]
        sampled_edge = self._choose(other_edges)
        prefix_log_prob = edge_log_probs[:step].sum().item()
        for edge in other_edges:
            if edge != sampled_edge:
                prefix = _Prefix(np.concatenate((path[:step], [edge])))
                self._push(
                    prefix,
                    prefix_log_prob + self._lattice.log_probability.item(edge),
                    score,
                )
        self._push_departures(deviations._replace(high=step), score)
        self._push_departures(deviations._replace(low=step + 1), score)
        return np.concatenate((path[:step], [sampled_edge]))

    def _completed(self, prefix: np.ndarray, sampled_path: SampledPath) -> np.ndarray:
        """Extend ``prefix`` to the path with the highest perturbed score.

        That path has the same distribution as an ordinary sample, so an unused sampled path supplies the later units.
        """
        targets = self._lattice.target[prefix].tolist()
        unit_suffix = []
        while targets and targets[-1] != UNIT_END:
            unit_suffix.append(self._choose(list(self._edges_from(targets[-1]))))
            targets.append(self._lattice.target[unit_suffix[-1]])
        first_unit, end_unit = self._lattice.first_unit[self._text : self._text + 2]
        remaining_edges = sampled_path.edges[
            sampled_path.unit_offsets[
                first_unit + targets.count(UNIT_END)
            ] : sampled_path.unit_offsets[end_unit]
        ]
        return np.concatenate(
            [prefix, np.array(unit_suffix, np.int64), remaining_edges]
        )

    def _edges_from(self, node: int) -> range:
        return range(*self._lattice.first_edge[node : node + 2].tolist())

    def _choose(self, edges: list[int]) -> int:
        if len(edges) == 1:
            return edges[0]
        log_probs = list(map(self._lattice.log_probability.item, edges))
        max_log_prob = max(log_probs)
        return self._random.choices(
            edges, [math.exp(log_prob - max_log_prob) for log_prob in log_probs]
        )[0]


def _gumbel_log_survival(margin: float) -> float:
    """Return the log-probability that a Gumbel variable exceeds its location minus ``margin``."""
    return margin if margin < -40 else math.log(-math.expm1(-math.exp(min(margin, 40))))
