"""Quality rules for documents: counts per text, and robust outlier
rejection within each language and source.

Each text is described by a vector of transformed statistics. Within a
group (one language of one source) the minimum covariance determinant
estimate is the centre and covariance of the three quarters of the
documents that lie closest together, so junk in a group cannot pull the
estimate towards itself. Documents far from the centre in Mahalanobis
distance are rejected. A group too small for an estimate is judged by that
of its whole language, and by that of all documents if the language is small.

The estimate is found by concentration steps over all documents: measure
every document's distance under the present estimate, keep the closest
three quarters, estimate again, until the determinant stops falling. A step
never ranks a group in one task. Documents are counted into narrow distance
bins that carry the sums needed for a mean and a covariance, and the bins,
at most about a thousand per group, are what a group's task receives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.storage import stored
from ordermart.llm.text import ALPHANUMERIC, LINES, SPACED, SpanHasher, mix64, per_row, slices, spans

WINDOW = 5
#: Share of a group that the estimate is made from.
CLOSEST = 0.75
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_marks", "n_capitals"]
FEATURES = ["word_length", "marks", "capitals"]

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CAPITALS = np.isin(np.arange(256), range(0x41, 0x5B))


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Masks of the keys that occur twice or more, and of those that equal an earlier one."""
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    later = np.zeros(len(keys), bool)
    later[order[1:][same]] = True
    any_of = later.copy()
    any_of[order[:-1][same]] = True
    return any_of, later


def _count_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = SpanHasher(fold_case=False)
    for rows, data, offsets in slices(batches):
        starts, ends, first = spans(data, offsets, SPACED)
        row_of = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
        words = hasher(data, starts, ends)

        covered = np.zeros(len(words), bool)
        if len(words) >= WINDOW:
            last = len(words) - WINDOW + 1
            key = mix64(row_of[:last])
            for k in range(WINDOW):
                key = mix64(key ^ words[k:last + k])
            whole = np.flatnonzero(row_of[:last] == row_of[WINDOW - 1:])
            repeated = whole[_repeats(key[whole])[0]]
            for k in range(WINDOW):
                covered[repeated + k] = True

        in_word = np.concatenate([[0], np.cumsum(SPACED[data])])
        line_starts, line_ends, line_first = spans(data, offsets, LINES)
        line_rows = np.repeat(np.arange(len(line_first) - 1, dtype=np.uint64), np.diff(line_first))
        filled = in_word[line_ends] > in_word[line_starts]
        later = np.zeros(len(line_starts), bool)
        later[filled] = _repeats(mix64(line_rows[filled]) ^ hasher(data, line_starts, line_ends)[filled])[1]

        characters = (data & 0xC0) != 0x80
        found = {
            "n_words": np.diff(first),
            "word_chars": per_row(SPACED[data] & characters, offsets),
            "n_symbols": per_row(_SYMBOLS[data], offsets),
            "n_dup_lines": per_row(later, line_first),
            "n_repeat_words": per_row(covered, first),
            "n_marks": per_row(SPACED[data] & ~ALPHANUMERIC[data], offsets),
            "n_capitals": per_row(_CAPITALS[data], offsets),
        }
        kept = [(n, c) for n, c in zip(rows.schema.names, rows.columns) if n != "text"]
        yield pa.RecordBatch.from_arrays(
            [c for _, c in kept] + [pa.array(found[n].astype(np.int64)) for n in COUNTS], [n for n, _ in kept] + COUNTS)


def _group_keys(groups: tuple[str, ...]) -> Column:
    """Keys of a row's group and of the wider groups around it, the last of which holds all rows."""
    wider = [F.to_json(F.struct(*groups[:k]), {"ignoreNullFields": "false"}) for k in range(len(groups), 0, -1)]
    return F.array(*wider, F.lit("{}"))


def text_counts(docs: DataFrame, id_column: str = "doc_id", text: str = "text", groups: tuple[str, ...] = ()) -> DataFrame:
    """Per document: words (runs without ASCII white space), their
    characters, characters of ``#*$%&|<>``, lines that repeat an earlier
    line, words inside five-word windows that occur twice or more, other
    marks and ASCII capitals. A null text counts as empty."""
    source = docs.select(F.col(id_column).alias("id"), _group_keys(groups).alias("groups"), F.col(text).alias("text"))
    types = dict(source.dtypes)
    schema = f"id {types['id']}, groups array<string>, " + ", ".join(f"{c} bigint" for c in COUNTS)
    return source.mapInArrow(_count_text, schema)


def _chi_square(share: float, degrees: int) -> float:
    """Quantile of the chi-square distribution (Wilson and Hilferty's cube rule)."""
    a = 2 / (9 * degrees)
    return degrees * (1 - a + NormalDist().inv_cdf(share) * math.sqrt(a)) ** 3


def consistency(share: float, degrees: int) -> float:
    """What the covariance of the closest ``share`` of a normal group is of the
    covariance of the whole group."""
    half = _chi_square(share, degrees) / 2
    return 1 - half ** (degrees / 2) * math.exp(-half) / (math.gamma(degrees / 2 + 1) * share)


def _distance(x: list[Column], prefix: str) -> Column:
    """Squared Mahalanobis distance to a centre and inverse covariance held in arrays."""
    off = [v - F.col(f"{prefix}mean")[i] for i, v in enumerate(x)]
    n = len(x)
    return sum((F.col(f"{prefix}inverse")[i * n + j] * off[i] * off[j] for i in range(n) for j in range(n)), F.lit(0.0))


def _estimates(share: float, floor: float):
    """Per group: mean and covariance of the closest ``share`` of its documents, from its distance bins."""
    n = len(FEATURES)

    def estimate(bins: pa.Table) -> pa.Table:
        group = bins["grp"][0]
        order = np.argsort(bins["bin"].to_numpy())
        values = {c: bins[c].to_numpy()[order] for c in bins.column_names if c not in ("grp", "bin")}
        upto = values["n"].cumsum()
        last = int(np.searchsorted(upto, share * upto[-1]))
        held = {c: v[:last + 1].sum() / upto[last] for c, v in values.items()}
        mean = np.array([held[f"s{i}"] for i in range(n)])
        square = np.array([[held[f"s{min(i, j)}_{max(i, j)}"] for j in range(n)] for i in range(n)])
        covariance = square - np.outer(mean, mean) + np.eye(n) * floor ** 2
        return pa.table({
            "grp": pa.array([group.as_py()]), "members": pa.array([int(upto[-1])]), "mean": pa.array([mean.tolist()]),
            "inverse": pa.array([np.linalg.inv(covariance).ravel().tolist()]),
            "spread": pa.array([float(np.linalg.slogdet(covariance)[1])])})

    return estimate


def robust_estimates(features: DataFrame, share: float = CLOSEST, floor: float = 0.01, rounds: int = 8) -> DataFrame:
    """Minimum covariance determinant estimate of each group ``grp`` of
    ``features``: members, mean, inverse covariance and log determinant
    (``spread``). Starts from each group's medians and quartiles."""
    n = len(FEATURES)
    quartiles = features.groupBy("grp").agg(*[
        F.percentile_approx(c, [0.25, 0.5, 0.75], 1000).alias(c) for c in FEATURES])
    spread = [F.greatest((F.col(c)[2] - F.col(c)[0]) / 1.349, F.lit(floor)) for c in FEATURES]
    now = stored(quartiles.select(
        "grp", F.array(*[F.col(c)[1] for c in FEATURES]).alias("mean"),
        F.array(*[1 / (spread[i] * spread[i]) if i == j else F.lit(0.0) for i in range(n) for j in range(n)]).alias("inverse"),
        F.lit(math.inf).alias("spread")))
    x = [F.col(c) for c in FEATURES]
    for _ in range(rounds):
        # Sixteen bins for each doubling of the distance. Group and bin form one
        # new key, so rows of a large group are summed before they are shuffled.
        near = features.join(now, "grp").withColumn("d", _distance(x, ""))
        level = F.greatest(F.lit(-320), F.least(F.lit(640), F.floor(16 * F.log2(F.col("d") + 1e-9)))).cast("int")
        bins = near.groupBy(F.struct("grp", level.alias("bin")).alias("cell")).agg(
            F.count("*").alias("n"), *[F.sum(v).alias(f"s{i}") for i, v in enumerate(x)],
            *[F.sum(x[i] * x[j]).alias(f"s{i}_{j}") for i in range(n) for j in range(i, n)])
        found = stored(bins.select("cell.*", *bins.columns[1:]).groupBy("grp").applyInArrow(
            _estimates(share, floor), "grp string, members bigint, mean array<double>, inverse array<double>, spread double"))
        before = now.select("grp", F.col("spread").alias("old"))
        falls = found.join(before, "grp").where(F.col("spread") < F.col("old") - 0.05).limit(1).count()
        now = found
        if not falls:
            break
    return now


def quality_verdicts(docs: DataFrame, id_column: str = "doc_id", text: str = "text",
                     groups: tuple[str, ...] = ("lang", "source"), cutoff: float = 1 - 2e-6, min_group: int = 20,
                     few_words: int = 60) -> DataFrame:
    """Verdict per document: its id, the counts of ``text_counts``,
    ``base_failed`` (fewer than 10 words, or over a fifth of the words in
    repeated windows), ``distance`` (squared, from its group's centre) and
    ``kept``.

    The vector holds the logarithm of the mean word length and the square
    roots of the shares of marks and of capitals. Shares in a text of few
    words scatter more, so its distance counts for ``n / (n + few_words)``.
    ``cutoff`` is the share of a normal group that lies within the limit.
    Null group values form groups of their own. A group with fewer than
    ``min_group`` documents that pass the base rules has no usable
    covariance. Its documents are measured in the next wider group: ``groups``
    without its last column, and so on up to all documents. Only if these are
    too few as well, the base rules decide alone and the distance is null."""
    counts = text_counts(docs, id_column, text, groups)
    chars = F.greatest(F.col("word_chars"), F.lit(1))
    words = F.greatest(F.col("n_words"), F.lit(1))
    table = stored(counts.select(
        "*", F.log(chars / words).alias("word_length"), F.sqrt(F.col("n_marks") / chars).alias("marks"),
        F.sqrt(F.col("n_capitals") / chars).alias("capitals")))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    table = table.withColumn("base_failed", failed)
    estimates = robust_estimates(table.where(~failed).select(F.explode("groups").alias("grp"), *FEATURES))
    estimates = estimates.where(F.col("members") >= min_group).select("grp", F.struct("mean", "inverse").alias("estimate"))
    own = F.col("groups")[0].alias("own")
    narrowest = table.select("groups").distinct().select(own, F.posexplode("groups").alias("width", "grp")).join(estimates, "grp").groupBy(
        "own").agg(F.min_by("estimate", "width").alias("estimate")).select("own", "estimate.*")
    distance = _distance([F.col(c) for c in FEATURES], "") * F.col("n_words") / (F.col("n_words") + few_words)
    distance = distance * consistency(CLOSEST, len(FEATURES))
    limit = _chi_square(cutoff, len(FEATURES))
    return table.withColumn("own", own).join(narrowest, "own", "left").select(
        F.col("id").alias(id_column), *COUNTS[:5], "base_failed", distance.alias("distance"),
        (~F.col("base_failed") & (F.coalesce(distance, F.lit(0.0)) <= limit)).alias("kept"))
