"""Quality rules: fixed limits, and robust outliers in several statistics at once.

Every document becomes a short vector of transformed text statistics.  For each
language and source, the minimum-covariance-determinant estimate gives a centre
and a covariance that outliers cannot pull: those of the three quarters of the
documents whose covariance has the smallest determinant.  The search has three
starts at medians and median deviations, which differ in how they measure
correlation.  Each step keeps the documents nearest to the centre and estimates
both anew from them, which never raises the determinant.  After two steps the
start with the smallest determinant goes on until its determinant stays.
Documents whose Mahalanobis distance from their own source's centre is too
large are rejected.

Everything here is column expressions and grouped aggregates.  A step sends one
partial sum per source and task, so a source with most of the rows costs no
more than another.  All starts and sources take their steps together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskline.llm.tables import broadcast_if_small
from deskline.session import ensure_checkpoint_dir

SYMBOLS = "[#*$%&|<>]"

# Share of each source's documents that the estimates rest on.
CORE_SHARE = 0.75
# Median of the chi-square distribution with four degrees of freedom.
CHI2_MEDIAN_4 = 3.3567
# Smallest standard deviation of a statistic.  Without it, a source whose
# documents all have no symbols would reject one with a single symbol.
LEAST_SPREAD = 0.04
# Sources with fewer documents of a language are estimated together, and so are
# languages whose small sources have fewer in all.
MIN_DOCUMENTS = 50
# Name of the pool of those languages; the other pools have JSON objects as names.
REST = "rest"
# Squared distance beyond which a document is an outlier.  Text statistics have
# longer tails than a normal distribution, so this is three times the latter's
# 0.9999 quantile.
MAX_DISTANCE = 70.0

# The search ends when no determinant falls by more than this share.
SETTLED = 0.001

VECTOR = ["__x1", "__x2", "__x3", "__x4"]
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _count_signs(text: Column, signs: str) -> Column:
    """How often characters of a class such as ``[A-Z]`` occur."""
    return F.size(F.split(text, signs)) - 1


def _with_counts(docs: DataFrame) -> DataFrame:
    """Add the counts that both the rules and the vector of a text are made of; null counts as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return (docs.withColumns({
        "__words": F.array_remove(F.split(text, r"[\x20\x09-\x0D]"), ""),
        "__lines": F.split(text, "\n"),
        "n_symbols": _count_signs(text, SYMBOLS).cast("bigint"),
        "__capitals": _count_signs(text, "[A-Z]"),
    }).withColumns({
        "n_words": F.size("__words").cast("bigint"),
        "word_chars": F.length(F.array_join("__words", "")).cast("bigint"),
    }))


def _with_vector(counted: DataFrame) -> DataFrame:
    """Add word length, symbols, capitals and line length, on scales where clean texts spread evenly.

    Sixty characters of ordinary text are added to the counts first, so that a
    short text is not judged by one odd word.
    """
    signs, words = F.col("word_chars") + 60.0, F.col("n_words")
    return counted.withColumns(dict(zip(VECTOR, [
        F.log(signs / (words + 12)),
        F.sqrt(F.col("n_symbols") / signs),
        F.sqrt((F.col("__capitals") + 2) / signs),
        F.log((words + 60.0) / (F.size("__lines") + 5)) / 4])))


def _group_key() -> Column:
    """Language and source in one value; a null differs from every text."""
    return F.to_json(F.struct(F.col("lang").cast("string").alias("l"), F.col("source").cast("string").alias("s")))


def _distance() -> Column:
    """Squared Mahalanobis distance, from the rows of the inverted Cholesky factor."""
    total = F.lit(0.0)
    for i in range(4):
        part = F.lit(0.0)
        for j in range(i + 1):
            part = part + F.col(f"__w{i}{j}") * (F.col(VECTOR[j]) - F.col(f"__m{j}"))
        total = total + part * part
    return total


def _factor(moments: DataFrame) -> DataFrame:
    """Turn covariances __c{i}{j} into the inverse of their Cholesky factor, __w{i}{j}."""
    out = moments
    for i in range(4):
        for j in range(i + 1):
            rest = F.col(f"__c{i}{j}")
            for k in range(j):
                rest = rest - F.col(f"__l{i}{k}") * F.col(f"__l{j}{k}")
            # The floor on the variances keeps the factor regular.
            value = F.sqrt(F.greatest(rest, F.lit(LEAST_SPREAD ** 2 / 100))) if i == j else rest / F.col(f"__l{j}{j}")
            out = out.withColumn(f"__l{i}{j}", value)
    for i in range(4):
        for j in range(i + 1):
            if i == j:
                value = 1 / F.col(f"__l{i}{i}")
            else:
                value = F.lit(0.0)
                for k in range(j, i):
                    value = value - F.col(f"__l{i}{k}") * F.col(f"__w{k}{j}")
                value = value / F.col(f"__l{i}{i}")
            out = out.withColumn(f"__w{i}{j}", value)
    log_determinant = sum((2 * F.log(f"__l{i}{i}") for i in range(4)), F.lit(0.0))
    return out.select("__pool", "__start", log_determinant.alias("__size"), *[f"__m{i}" for i in range(4)],
                      *[f"__w{i}{j}" for i in range(4) for j in range(i + 1)])


def _quantile(value: Column, share: float) -> Column:
    return F.percentile_approx(value, share, 2000)


def _starts(vectors: DataFrame) -> DataFrame:
    """Three first estimates of each pool, at its medians and median deviations.

    Correlations are none, those of the deviations' hyperbolic tangents, or those
    of their directions; a far document weighs little in any of them.
    """
    medians = vectors.groupBy("__pool").agg(*[_quantile(F.col(x), 0.5).alias(f"__m{i}") for i, x in enumerate(VECTOR)])
    spreads = (vectors.join(broadcast_if_small(medians.checkpoint()), "__pool").groupBy("__pool")
               .agg(*[F.first(f"__m{i}").alias(f"__m{i}") for i in range(4)],
                    *[F.sqrt(F.pow(1.4826 * _quantile(F.abs(F.col(x) - F.col(f"__m{i}")), 0.5), 2) + LEAST_SPREAD ** 2)
                      .alias(f"__s{i}") for i, x in enumerate(VECTOR)])).checkpoint()
    scaled = vectors.join(broadcast_if_small(spreads), "__pool").select("__pool", *[
        ((F.col(x) - F.col(f"__m{i}")) / F.col(f"__s{i}")).alias(f"__z{i}") for i, x in enumerate(VECTOR)])
    length = F.sqrt(sum((F.col(f"__z{i}") * F.col(f"__z{i}") for i in range(4)), F.lit(1e-12)))
    views = {"tangent": [F.tanh(f"__z{i}") for i in range(4)], "direction": [F.col(f"__z{i}") / length for i in range(4)]}
    products = scaled.groupBy("__pool").agg(*[
        F.avg(view[i] * view[j]).alias(f"__{name}{i}{j}") for name, view in views.items() for i in range(4) for j in range(i + 1)])

    def covariance(name: str, i: int, j: int) -> Column:
        if i == j:
            share = F.lit(1.0)
        elif name == "none":
            share = F.lit(0.0)
        else:
            spread = F.sqrt(F.col(f"__{name}{i}{i}") * F.col(f"__{name}{j}{j}"))
            share = F.when(spread > 0, F.col(f"__{name}{i}{j}") / spread).otherwise(0.0)
        return (share * F.col(f"__s{i}") * F.col(f"__s{j}")).alias(f"__c{i}{j}")

    starts = F.array(*[F.struct(F.lit(name).alias("__start"), *[covariance(name, i, j) for i in range(4) for j in range(i + 1)])
                       for name in ("none", *views)])
    return _factor(spreads.join(products, "__pool").select("__pool", *[f"__m{i}" for i in range(4)], F.inline(starts)))


def _concentrate(vectors: DataFrame, estimates: DataFrame) -> DataFrame:
    """Estimates from the documents nearest to the centres of the given ones, for every pool and start."""
    key = ["__pool", "__start"]
    near = vectors.join(broadcast_if_small(estimates), "__pool").select(*key, *VECTOR, _distance().alias("__d"))
    cuts = near.groupBy(*key).agg(_quantile(F.col("__d"), CORE_SHARE).alias("__cut")).checkpoint()
    core = near.join(broadcast_if_small(cuts), key).where(F.col("__d") <= F.col("__cut"))
    moments = core.groupBy(*key).agg(
        *[F.avg(x).alias(f"__m{i}") for i, x in enumerate(VECTOR)],
        *[(F.covar_pop(VECTOR[i], VECTOR[j]) + (LEAST_SPREAD ** 2 if i == j else 0.0)).alias(f"__c{i}{j}")
          for i in range(4) for j in range(i + 1)])
    return _factor(moments).checkpoint()


def smallest_determinants(vectors: DataFrame) -> DataFrame:
    """Centre, inverted Cholesky factor and logarithm of the determinant (``__size``) of each pool's best estimate."""
    estimates = _starts(vectors).checkpoint()
    for _ in range(2):
        estimates = _concentrate(vectors, estimates)
    whole = F.struct(*estimates.columns)
    best = estimates.groupBy("__pool").agg(F.min_by(whole, F.struct("__size", "__start")).alias("best")).select("best.*").checkpoint()
    while True:
        after = _concentrate(vectors, best)
        fallen = after.select("__pool", F.col("__size").alias("__after")).join(best, "__pool").where(
            F.col("__after") < F.col("__size") - SETTLED)
        if fallen.isEmpty():
            return best.drop("__start")
        # Quantiles are approximate, so that a settled determinant may also rise a little.
        pair = best.union(after)
        best = pair.groupBy("__pool").agg(F.min_by(F.struct(*pair.columns), "__size").alias("best")).select("best.*").checkpoint()


def robust_estimates(docs: DataFrame) -> DataFrame:
    """Centre and inverted Cholesky factor of each language and source (one row for each that occurs).

    What is left of languages whose small sources together have fewer than
    ``MIN_DOCUMENTS`` documents is estimated across languages, or from all
    documents if that is still too few.  Only a table with fewer documents in
    all gets no rows: nothing in it shows what is usual.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    vectors = (_with_vector(_with_counts(docs.select("text", "lang", "source")))
               .select(_group_key().alias("__group"), F.col("lang").cast("string").alias("__lang"), *VECTOR)
               .checkpoint())
    sizes = vectors.groupBy("__group", "__lang").agg(F.count(F.lit(1)).alias("__n"))
    pools = sizes.select("__group", "__n", F.when(F.col("__n") >= MIN_DOCUMENTS, F.col("__group"))
                         .otherwise(F.to_json(F.struct(F.col("__lang").alias("l")))).alias("__pool"))
    pools = pools.checkpoint()
    totals = pools.groupBy("__pool").agg(F.sum("__n").alias("__total"))
    pools = pools.join(totals, "__pool").select("__group", "__n", F.when(
        F.col("__total") >= MIN_DOCUMENTS, F.col("__pool")).otherwise(REST).alias("__pool")).checkpoint()
    total, rest = pools.agg(F.sum("__n"), F.sum(F.when(F.col("__pool") == REST, F.col("__n")))).first()
    pools = pools.drop("__n")
    members = pools
    if rest and rest < MIN_DOCUMENTS:
        members = pools.where(F.col("__pool") != REST)
        if total >= MIN_DOCUMENTS:
            members = members.union(pools.select("__group", F.lit(REST)))
    vectors = vectors.join(broadcast_if_small(members), "__group").select("__pool", *VECTOR)

    estimates = smallest_determinants(vectors)
    # The core is narrower than the whole: scale so that the median distance is a normal sample's.
    scale = (vectors.join(broadcast_if_small(estimates), "__pool").groupBy("__pool")
             .agg(F.greatest(_quantile(_distance(), 0.5) / CHI2_MEDIAN_4, F.lit(1.0)).alias("__scale")))
    return (estimates.join(scale, "__pool").join(pools, "__pool").drop("__pool")).checkpoint()


def _with_repeats(counted: DataFrame) -> DataFrame:
    """Add n_dup_lines and n_repeat_words.

    ``n_repeat_words`` counts the words inside any run of five words that the
    text holds twice or more, the first occurrence included.
    """
    lines = F.filter("__lines", lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    out = counted.withColumns({
        "__hashes": F.transform("__words", lambda word: F.xxhash64(word)),
        "__lines": lines,
    })
    runs = F.transform(F.slice("__hashes", F.lit(1), F.greatest(F.size("__hashes") - 4, F.lit(0))),
                       lambda first, i: F.xxhash64(first, *[F.get(F.col("__hashes"), i + k) for k in range(1, 5)]))
    out = out.withColumns({
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("bigint"),
        "__runs": runs,
    })
    # Only texts with a repeated run need their runs sorted and compared with the next.
    out = out.withColumn("__placed", F.when(
        F.size(F.array_distinct("__runs")) < F.size("__runs"),
        F.sort_array(F.transform("__runs", lambda run, i: F.struct(run.alias("run"), i.alias("i"))))))
    nothing = F.array().cast("array<int>")
    pairs = F.zip_with("__placed", F.slice("__placed", F.lit(2), F.greatest(F.size("__placed") - 1, F.lit(0))),
                       lambda a, b: F.when(a["run"] == b["run"], F.array(a["i"], b["i"])).otherwise(nothing))
    covered = F.array_distinct(F.flatten(F.transform(
        F.array_distinct(F.flatten(pairs)), lambda i: F.array(*[i + k for k in range(5)]))))
    return out.withColumn("n_repeat_words",
                          F.when(F.col("__placed").isNull(), F.lit(0)).otherwise(F.size(covered)).cast("bigint"))


def apply_quality_rules(docs: DataFrame) -> DataFrame:
    """Add the rules' counts, ``base_failed``, ``distance`` and the verdict ``kept`` to every document.

    ``docs`` has text, lang and source, any of them null; null text counts as
    empty.  Texts under ten words, and texts with over a fifth of their words in
    repeated runs, fail whatever their distance.  The distance is null, and
    rejects nothing, in a table of fewer than ``MIN_DOCUMENTS`` documents.  Columns
    named like the results are replaced; every row is kept, repeated ones too.
    """
    estimates = broadcast_if_small(robust_estimates(docs))
    counted = _with_repeats(_with_vector(_with_counts(docs))).withColumn("__group", _group_key())
    others = [c for c in counted.columns if c not in COUNTS and (c in [*VECTOR, "__group"] or not c.startswith("__"))]
    # A filter on the verdict would otherwise be pushed down to the text, each count written out again for every use.
    counted = counted.select(*others, F.inline(F.array(F.struct(*COUNTS))))
    judged = (counted.join(estimates, "__group", "left")
              .withColumn("distance", _distance() / F.col("__scale"))
              .withColumn("base_failed", (F.col("n_words") < 10)
                          | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
              .withColumn("kept", ~F.col("base_failed")
                          & (F.col("distance").isNull() | (F.col("distance") <= MAX_DISTANCE))))
    return judged.drop(*[c for c in judged.columns if c.startswith("__")])
