"""Quality rules: text statistics, fixed limits, and robust outliers within language and source.

The statistics of each text are columns built from Spark's own functions. Texts
within the fixed limits are then held against their peers: the minimum
covariance determinant method fits centre and scatter to the three quarters of
a group that lie closest together, so junk cannot widen the norm it is judged
by, and texts far away in Mahalanobis distance are rejected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kaiten.llm.stored import stored, table

LEAST_WORDS = 50
REPEAT_PERCENT = 50
#: What a source's own figures weigh less than, in texts: those of its language are added as so many texts. Those of
#: all texts are added to a language's in the same way, and to them a usual variance.
PRIOR, USUAL_VARIANCE = 300, 0.05
KEPT_SHARE, STEPS = 0.75, 3
#: Squared distance (twenty deviations) beyond which a text is rejected, where half of a group lies within MEDIAN.
LIMIT = 400.0
#: Median of the chi-squared distribution with four degrees of freedom.
MEDIAN = 3.357
#: Added to each variance, so that a statistic that is the same in most texts doesn't reject the rest.
FLOOR = 0.01

VECTOR = ["length", "word_length", "symbols", "repeats"]
_SPACES = r"[\x20\x09-\x0D]+"


def with_statistics(texts: DataFrame) -> DataFrame:
    """Adds word, symbol and repetition counts of ``text`` (null: none).

    ``n_repeat_words`` counts the words that lie in a window of three words found
    twice or more. Windows are hashed, and hash and position share one 64-bit
    number, so one sort of numbers brings equal windows together.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    out = texts.withColumns({
        "words": F.filter(F.split(text, _SPACES), lambda w: w != ""), "lines": lines,
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
        "word_chars": (F.length(text) - F.length(F.regexp_replace(text, r"[^\x20\x09-\x0D]+", ""))).cast("long")})
    out = out.withColumns({
        "n_words": F.size("words").cast("long"), "bits": F.length(F.bin(F.size("words"))),
        "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long")})
    window = "xxhash64(get(words, i), get(words, i + 1), get(words, i + 2))"
    out = out.withColumn("windows", F.expr(
        f"""if(size(words) < 3, array(), sort_array(
            transform(sequence(0, greatest(size(words) - 3, 0)), i -> shiftleft({window}, bits) | i)))"""))
    out = out.withColumn("windows", F.expr("""filter(windows, (x, i) ->
        shiftright(x, bits) = shiftright(get(windows, i + 1), bits)
        or shiftright(x, bits) = shiftright(get(windows, i - 1), bits))"""))
    covered = F.expr("""aggregate(
        sort_array(transform(windows, x -> x & (shiftleft(1L, bits) - 1))), named_struct('n', 0L, 'upto', 0L),
        (seen, at) -> named_struct('n', seen.n + at + 3 - greatest(at, seen.upto), 'upto', at + 3), seen -> seen.n)""")
    return out.withColumn("n_repeat_words", covered).drop("words", "lines", "bits", "windows")


def _distance(centre: str = "m", scatter: str = "c") -> Column:
    """Squared Mahalanobis distance of VECTOR, by Cholesky's factors written out as columns."""
    p, low, solved = len(VECTOR), {}, []
    for i in range(p):
        for j in range(i + 1):
            rest = reduce(lambda a, k: a - low[i, k] * low[j, k], range(j), F.col(f"{scatter}{j}{i}"))
            low[i, j] = F.sqrt(F.greatest(rest + FLOOR, F.lit(FLOOR / 2))) if i == j else rest / low[j, j]
        off = F.col(VECTOR[i]) - F.col(f"{centre}{i}")
        solved.append(reduce(lambda a, k: a - low[i, k] * solved[k], range(i), off) / low[i, i])
    return reduce(lambda a, b: a + b, (z * z for z in solved))


def _levels(rows: DataFrame, *columns: str) -> DataFrame:
    """Each row as a member of its source, of its language and of all texts (``peers``)."""
    return rows.select(F.explode(F.array("own", "lang", F.lit(0))).alias("peers"), *columns)


def _estimate(rows: DataFrame) -> DataFrame:
    """Rows n, centre m0, m1, ... and scatter c00, c01, ... of each group."""
    p = range(len(VECTOR))
    return rows.groupBy("peers").agg(
        F.count("*").alias("n"), *(F.avg(VECTOR[i]).alias(f"m{i}") for i in p),
        *(F.covar_pop(VECTOR[i], VECTOR[j]).alias(f"c{i}{j}") for i in p for j in p if i <= j))


def _fit(rows: DataFrame) -> DataFrame:
    """Centre and scatter of the KEPT_SHARE of each group that lies closest together.

    The fit starts from the rows nearest to the medians and takes STEPS rounds of
    fitting and choosing the nearest rows again. Only the few numbers of each
    group are written between rounds.
    """
    fit = stored(rows.groupBy("peers").agg(*(F.percentile_approx(v, 0.5, 10000).alias(f"m{i}") for i, v in enumerate(VECTOR))), "medians")
    distance = reduce(lambda a, b: a + b, (F.abs(F.col(v) - F.col(f"m{i}")) for i, v in enumerate(VECTOR)))
    for _ in range(STEPS):
        placed = rows.join(fit, "peers").select("peers", *VECTOR, distance.alias("distance"))
        within = stored(placed.groupBy("peers").agg(F.percentile_approx("distance", KEPT_SHARE, 10000).alias("within")), "within")
        fit = stored(_estimate(placed.join(within, "peers").where("distance <= within")), "estimates")
        distance = _distance()
    return fit


def _shrunk(groups: DataFrame, figures: DataFrame, usual: dict[str, Column]) -> DataFrame:
    """The figures of each source, drawn towards those of its language, of all texts and the usual ones by PRIOR texts each."""
    named = lambda level: figures.select(*(F.col(c).alias(f"{level}_{c}") for c in figures.columns))
    joined = (groups.join(named("own"), F.col("own") == F.col("own_peers")).join(named("lang"), F.col("lang") == F.col("lang_peers"))
              .join(named("all"), F.col("all_peers") == 0))

    def blend(name: str) -> Column:
        value = usual[name]
        for level in ("all", "lang", "own"):
            n = F.col(f"{level}_n")
            value = (n * F.col(f"{level}_{name}") + PRIOR * value) / (n + PRIOR)
        return value.alias(name)

    return joined.select("own", *(blend(c) for c in usual))


def outlier_distances(rows: DataFrame) -> DataFrame:
    """Adds ``distance``, the squared robust distance of VECTOR within the row's source ``own`` and language ``lang``."""
    groups, p = rows.select("own", "lang").distinct(), range(len(VECTOR))
    usual = {f"m{i}": F.col(f"all_m{i}") for i in p}
    usual |= {f"c{i}{j}": F.lit(USUAL_VARIANCE if i == j else 0.0) for i in p for j in p if i <= j}
    placed = stored(rows.join(_shrunk(groups, _fit(_levels(rows, *VECTOR)), usual), "own")
                    .select(*rows.columns, _distance().alias("raw")), "distances")
    half = _levels(placed, "raw").groupBy("peers").agg(F.count("*").alias("n"), F.percentile_approx("raw", 0.5, 10000).alias("half"))
    scale = _shrunk(groups, stored(half, "scales"), {"half": F.lit(MEDIAN)})
    return placed.join(scale, "own").select(*rows.columns, (F.col("raw") * MEDIAN / F.greatest("half", F.lit(1e-9))).alias("distance"))


def quality_verdicts(docs: DataFrame, id_column: str = "doc_id", groups: tuple[str, str] = ("lang", "source")) -> DataFrame:
    """Statistics and verdict for every document.

    docs: the id column, ``text`` and the two grouping columns; others are not
    read. Returns ``document`` (a key made of id and text), the id column, the
    statistics, ``base_failed`` (too few words, or too many in repeated windows),
    ``distance`` (null where the limits decide) and ``kept``.

    A null or empty text has no words and fails. Null languages and sources form
    groups of their own. The fewer texts a source has, the more its language counts,
    at any size by the same formula. Repeated rows get the same verdict.
    """
    lang, source = groups
    stats = with_statistics(docs.select(F.xxhash64(id_column, "text").alias("document"), F.col(id_column).alias("id"), "text",
                                        F.xxhash64(F.lit(1), lang).alias("lang"), F.xxhash64(F.lit(2), lang, source).alias("own")))
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * REPEAT_PERCENT)
    stats = stored(stats.drop("text").withColumn("base_failed", failed), "statistics")
    passed = stats.where("not base_failed")
    vectors = passed.select(
        "document", "own", "lang", F.log("n_words").alias("length"), F.log(F.col("word_chars") / F.col("n_words")).alias("word_length"),
        F.log1p(100 * F.col("n_symbols") / F.col("n_words")).alias("symbols"),
        F.sqrt(F.col("n_repeat_words") / F.col("n_words")).alias("repeats"))
    far = outlier_distances(stored(vectors, "vectors")).select("document", "distance").dropDuplicates(["document"])
    return stats.join(far, "document", "left").select(
        "document", F.col("id").alias(id_column), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= LIMIT)).alias("kept"), "distance")


def without_poor_texts(docs: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """The documents whose verdict is to keep them, with their own columns."""
    gone = quality_verdicts(docs, id_column, **options).where("not kept").select("document").distinct()
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.xxhash64(id_column, "text").alias("document"))
    return rows.join(gone, "document", "left_anti").select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdicts of all documents."""
    return quality_verdicts(table(spark, folder, "documents")).drop("document")
