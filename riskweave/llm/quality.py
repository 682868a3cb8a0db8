"""Quality rules for documents: fixed floors, and outliers of text statistics.

Each document gets a few statistics of its whole text, brought to a comparable scale. For every
language and source the minimum covariance determinant gives a mean and covariance that odd
documents can't distort: from two starts, each step keeps the documents nearest to the current
estimate and estimates anew, and the start that ends with the smaller determinant wins. Documents
whose Mahalanobis distance is far beyond what their group shows are rejected.

Small groups say little about themselves, so each group's estimate is blended with its language's and
that with the one over all documents, weighted by their sizes.

All steps are SQL expressions and grouped sums. Texts are read once; the rounds run on the
statistics, a few numbers per document.
"""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.operators.cutoff import salted_join
from riskweave.session import checkpoint_root, planned_once

#: Statistics that are compared, with the smallest spread that each is taken to have, so that
#: groups of nearly equal documents don't reject one for a trifle.
STATISTICS = {"size": 0.5, "word_length": 0.08, "symbols": 0.02, "repeats": 0.05}
CORE = 0.75  # share of a group's documents that its estimate rests on
STEPS = 3
PRIOR = 50  # the wider estimate counts as much as this many documents of the group
MOST_SHARED = 20_000  # groups whose values, some 500 bytes each, are sent to every executor
CUTOFF = 60.0  # squared distance; a normal document of 4 statistics has 4 on average, 18 once in 1,000

_BLANKS = " \t\n\x0b\f\r"
_BLANK_CLASS = r"[ \t-\r]"


def text_counts(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` of the whole text.

    Words are runs of characters other than blanks. A repeated word stands in a run of five words
    that the text holds at least twice. Null and empty texts count zero everywhere.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    packed = F.translate(text, _BLANKS, "")
    lines = F.filter(F.split(text, "\n", -1), lambda x: F.length(F.translate(x, _BLANKS, "")) > 0)
    counted = docs.withColumns({
        "_words": F.expr(rf"filter(split(coalesce(text, ''), r'{_BLANK_CLASS}+', -1), w -> w <> '')"),
        "word_chars": F.length(packed).cast("long"),
        "n_symbols": (F.length(packed) - F.length(F.translate(packed, "#*$%&|<>", ""))).cast("long"),
        "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
    })
    counted = counted.withColumns({
        "n_words": F.size("_words").cast("long"),
        "_hashes": F.expr("transform(_words, w -> xxhash64(w))"),
    }).drop("_words")
    runs = "transform(sequence(0, size(_hashes) - 5), i -> xxhash64({}))"
    runs = runs.format(", ".join(f"_hashes[i + {k}]" for k in range(5)))
    counted = counted.withColumn("_runs", F.expr(f"if(n_words < 5, cast(array() as array<bigint>), {runs})")).drop("_hashes")
    # Starts of runs found at least twice, in order; each covers the words up to the next start, five at most.
    by_run = "array_sort(transform(_runs, (h, i) -> named_struct('h', h, 'i', i)))"
    twice = """filter(sorted, (x, k) -> (k > 0 and sorted[k - 1].h = x.h)
                                     or (k + 1 < size(sorted) and sorted[k + 1].h = x.h))"""
    covered = """aggregate(starts, named_struct('n', 0L, 'at', -5),
        (s, i) -> named_struct('n', s.n + least(5, i - s.at), 'at', i), s -> s.n)"""
    repeated = f"""transform(array({by_run}), sorted ->
        transform(array(array_sort(transform({twice}, x -> x.i))), starts -> {covered})[0])[0]"""
    some = F.size(F.array_distinct("_runs")) < F.size("_runs")
    return counted.withColumn("n_repeat_words", F.when(some, F.expr(repeated)).otherwise(F.lit(0)).cast("long")).drop("_runs")


def _statistics() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "size": F.log1p(F.col("n_words")),
        "word_length": F.log((F.col("word_chars") + 1) / words),
        "symbols": F.sqrt(F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1))),
        "repeats": F.sqrt((F.col("n_repeat_words") + F.col("n_dup_lines")) / words),
    }


_NAMES = list(STATISTICS)
_PAIRS = [(i, j) for i in range(len(_NAMES)) for j in range(i + 1)]
_MOMENTS = [f"m_{i}" for i in range(len(_NAMES))] + [f"c_{i}_{j}" for i, j in _PAIRS]


def _factor(start: str = "") -> list[str]:
    """Select items for the Cholesky factor ``l_i_j`` of the covariance ``c_i_j``; later ones use earlier ones."""
    items = []
    for i, j in _PAIRS:
        rest = f"c_{i}_{j}{start}" + "".join(f" - l_{i}_{k}{start} * l_{j}_{k}{start}" for k in range(j))
        value = f"sqrt(greatest({rest}, 1e-12D))" if i == j else f"({rest}) / l_{j}_{j}{start}"
        items.append(f"{value} AS l_{i}_{j}{start}")
    return items


def _distance(start: str = "") -> str:
    """Squared Mahalanobis distance of a row's statistics from the mean and factor joined to it."""
    solved: list[str] = []
    for i, name in enumerate(_NAMES):
        known = "".join(f" - l_{i}_{k}{start} * {y}" for k, y in enumerate(solved))
        solved.append(f"(({name} - m_{i}{start}{known}) / l_{i}_{i}{start})")
    return " + ".join(f"{y} * {y}" for y in solved)


def _rejoin(rows: DataFrame, groups: DataFrame, few: bool, how: str = "inner") -> DataFrame:
    """Gives each row the values of its ``peers``; rows of a large group stay spread over many tasks."""
    if few:
        return rows.join(F.broadcast(groups), "peers", how)
    return salted_join(rows, groups, "peers", how, max_broadcast_bytes=-1)


def _core_moments(near: DataFrame) -> DataFrame:
    """Mean, covariance and factor of each group's rows within ``edge``, for both starts."""
    sums, moments, factors = [], [], []
    for s, start in enumerate(("_a", "_b")):
        inside = f"FILTER (WHERE d{start} <= edge[{s}])"
        sums += [f"avg({x}) {inside} AS m_{i}{start}" for i, x in enumerate(_NAMES)]
        sums += [f"avg({_NAMES[i]} * {_NAMES[j]}) {inside} AS p_{i}_{j}{start}" for i, j in _PAIRS]
        # The core's spread is smaller than that of all documents; the floors keep every matrix invertible.
        floors = {(i, i): low**2 for i, low in enumerate(STATISTICS.values())}
        moments += [f"m_{i}{start}" for i in range(len(_NAMES))] + [
            f"(p_{i}_{j}{start} - m_{i}{start} * m_{j}{start}) / {CORE}D + {floors.get((i, j), 0.0)}D AS c_{i}_{j}{start}"
            for i, j in _PAIRS
        ]
        factors += _factor(start)
    summed = near.sparkSession.sql(f"SELECT peers, {', '.join(sums)} FROM {{near}} GROUP BY peers", near=near)
    return summed.selectExpr("peers", *moments).selectExpr("*", *factors)


def robust_estimates(rows: DataFrame, few: bool) -> DataFrame:
    """``peers``, its number of rows ``n``, and the minimum covariance determinant estimate of its statistics."""
    quartiles = [F.percentile_approx(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), 1000).alias(f"q_{x}") for x in _NAMES]
    middle = rows.groupBy("peers").agg(F.count(F.lit(1)).alias("n"), *quartiles).checkpoint()
    away = [f"abs({x} - q_{x}[1]) / greatest((q_{x}[2] - q_{x}[0]) / 1.35D, {low}D)" for x, low in STATISTICS.items()]
    # Two starts: nearest by the sum of squares, and nearest in the statistic that is farthest off.
    starts = [f"{' + '.join(f'{a} * {a}' for a in away)} AS d_a", f"greatest({', '.join(away)}) AS d_b"]
    near = _rejoin(rows, middle, few).selectExpr("peers", *_NAMES, *starts)
    for step in range(STEPS + 1):
        edges = near.groupBy("peers").agg(
            F.array(*(F.percentile_approx(d, F.lit(CORE), 1000) for d in ("d_a", "d_b"))).alias("edge")
        )
        found = _core_moments(_rejoin(near, edges, few)).checkpoint()
        if step < STEPS:
            near = _rejoin(rows, found, few).selectExpr("peers", *_NAMES, f"{_distance('_a')} AS d_a", f"{_distance('_b')} AS d_b")
    size_a, size_b = (" * ".join(f"l_{i}_{i}{start}" for i in range(len(_NAMES))) for start in ("_a", "_b"))
    best = found.selectExpr("peers", *(f"if({size_a} <= {size_b}, {c}_a, {c}_b) AS {c}" for c in _MOMENTS))
    return best.join(middle.select("peers", "n"), "peers")


def _peers(level: int) -> str:
    """The group of a document at ``level``: 0 language and source, 1 language, 2 all documents."""
    lang, source = "lang" if level < 2 else "''", "source" if level < 1 else "''"
    return f"named_struct('level', {level}, 'lang', {lang}, 'source', {source})"


def blended_estimates(groups: DataFrame, found: DataFrame, few: bool) -> DataFrame:
    """Mean and factor for each ``lang, source`` of ``groups``, blended from the widest estimate to its own."""
    for level in (2, 1, 0):
        own = found.where(F.col("peers.level") == level).selectExpr("peers", "n", *(f"{c} AS own_{c}" for c in _MOMENTS))
        joined = _rejoin(groups.selectExpr("*", f"{_peers(level)} AS peers"), own, few or level == 2, "left")
        weight = f"coalesce(n / (n + {PRIOR}), 0D)"
        blend = "own_{0} AS {0}" if level == 2 else f"coalesce(own_{{0}}, 0D) * {weight} + {{0}} * (1 - {weight}) AS {{0}}"
        groups = joined.selectExpr("lang", "source", *(blend.format(c) for c in _MOMENTS))
    return groups.selectExpr(f"{_peers(0)} AS peers", *_MOMENTS).selectExpr("*", *_factor())


def judge_quality(docs: DataFrame, most_shared: int = MOST_SHARED) -> DataFrame:
    """``doc_id``, the text counts, ``base_failed``, ``distance`` and ``kept`` for every document.

    ``docs`` has ``doc_id, text, lang, source``. Documents with under 10 words or over 20 % repeated
    words fail the floors and take no part in the estimates. Null languages and sources count as empty
    strings. Repeated rows are judged alike, each for itself. Up to ``most_shared`` groups, their values
    are sent to all executors, beyond that joined; the verdicts are the same.
    """
    checkpoint_root(docs.sparkSession)
    counted = text_counts(docs.select("doc_id", "text", "lang", "source")).drop("text")
    counted = counted.withColumn("base_failed", F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words"))
    counted = counted.withColumns({**_statistics(), "lang": F.coalesce("lang", F.lit("")), "source": F.coalesce("source", F.lit(""))})
    counted = counted.checkpoint()
    groups = counted.select("lang", "source").distinct().checkpoint()
    n_groups = groups.count()
    few = n_groups <= most_shared
    levels = ", ".join(_peers(level) for level in range(3))
    rows = counted.where("not base_failed").selectExpr("doc_id", *_NAMES, f"explode(array({levels})) AS peers")
    with planned_once(docs.sparkSession, n_groups) if few else nullcontext():
        blended = blended_estimates(groups, robust_estimates(rows, few), few).checkpoint()
    both = _rejoin(counted.withColumn("peers", F.expr(_peers(0))), blended, few).withColumn("distance", F.expr(_distance()))
    kept = ~F.col("base_failed") & (F.col("distance") <= CUTOFF)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return both.select("doc_id", *counts, "base_failed", "distance", kept.alias("kept"))


def quality_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Text counts of every document and whether it passes the quality rules."""
    return judge_quality(spark.read.parquet(f"{base}/documents.parquet"))
