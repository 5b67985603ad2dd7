"""Quality rules whose cutoffs keep wrongly rejected documents under a set share.

Documents that people labelled good show how many of them a set of cutoffs would reject. Each
stratum tightens its cutoffs one step at a time, in a fixed order from loose to strict, as long as
an exact binomial test shows that all of them together reject few enough good documents. Since
the order is fixed, the steps don't have to share the error level. All steps are built-in column
expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteflow.session import fresh_dir

_SPACE = " \t\n\x0b\x0c\r"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals"]
#: Each rule rejects documents whose rate is above a cutoff, tried from the strictest on.
RULES = {
    "symbols": ("n_symbols / n_words", [0.02, 0.05, 0.1, 0.2, 0.4]),
    "capitals": ("n_capitals / greatest(word_chars, 1)", [0.1, 0.2, 0.4, 0.7]),
    "repeated_lines": ("n_dup_lines / n_words", [0.005, 0.01, 0.02, 0.05]),
    "repeated_words": ("n_repeat_words / n_words", [0.1, 0.2, 0.3, 0.4]),
}


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the ``MEASURES`` of each text (replacing columns of those names) and ``base_failed``.

    ``n_repeat_words`` counts the words inside three-word windows that occur at least twice in
    the text. Its windows are sorted by hash, so the work grows almost linearly with the text.
    Null and empty texts measure 0 everywhere and fail.
    """
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in (*MEASURES, "base_failed")]
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    inked = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_SPACE)) != "")
    words = F.split(F.btrim(text, F.lit(_SPACE)), "[ \\x09-\\x0D]+")
    first = docs.select(
        *kept, F.filter(words, lambda w: w != "").alias("__words"), inked.alias("__lines"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit("[A-Z]")).cast("long").alias("n_capitals"),
    )
    hashed = first.withColumns({
        "n_words": F.size("__words").cast("long"), "word_chars": F.length(F.array_join("__words", "")).cast("long"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
        "__codes": F.transform("__words", lambda w: F.xxhash64(w)),
    }).drop("__words", "__lines")
    windows = F.expr("""sort_array(transform(slice(__codes, 1, greatest(size(__codes) - 2, 0)),
        (c, i) -> struct(xxhash64(c, __codes[i + 1], __codes[i + 2]) as code, i as at)))""")
    repeated = F.expr("""transform(filter(__windows, (w, i) ->
        (i > 0 and __windows[greatest(i - 1, 0)].code = w.code)
        or (i + 1 < size(__windows) and __windows[least(i + 1, size(__windows) - 1)].code = w.code)), w -> w.at)""")
    covered = F.expr("size(array_distinct(flatten(transform(__repeated, i -> array(i, i + 1, i + 2)))))")
    counted = (hashed.withColumn("__windows", windows).withColumn("__repeated", repeated)
               .withColumn("n_repeat_words", covered.cast("long")))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counted.select(*kept, *MEASURES, failed.alias("base_failed"))


def _binomial_tail_sql(rejected: str, total: str, rate: float) -> str:
    """Probability of at most ``rejected`` successes in ``total`` trials of the given rate."""
    odds = math.log(rate / (1 - rate))
    step = f"""aggregate(sequence(1, {rejected}), struct({total} * {math.log1p(-rate)!r}D as term, {total} * {math.log1p(-rate)!r}D as total),
        (s, i) -> struct(s.term + ln(({total} - i + 1) / i) + {odds!r}D as term,
            greatest(s.total, s.term + ln(({total} - i + 1) / i) + {odds!r}D)
            + log1p(exp(-abs(s.total - s.term - ln(({total} - i + 1) / i) - {odds!r}D))) as total), s -> exp(s.total))"""
    # More rejections than expected at that rate can't pass any test.
    return f"case when {rejected} = 0 then exp({total} * {math.log1p(-rate)!r}D) when {rejected} >= {total} * {rate!r}D then 1D else {step} end"


def _binomial_tail(rejected: str, total: str, rate: float) -> Column:
    return F.expr(_binomial_tail_sql(rejected, total, rate))


def _error_levels(error_level: float, steps: int) -> list[float]:
    """Error level of a test after 0, 1, 2, ... failed ones.

    As long as no test has failed, only the first unsafe set in the order can be accepted wrongly,
    so each test may use nearly the whole level. After failures there is one such set for every
    choice of the failed steps, and these share the rest.
    """
    later = len(RULES) - 1
    return [0.9 * error_level, *(0.1 * error_level / later / math.comb(steps, k) for k in range(1, later + 1))]


def safe_cutoffs(measured: DataFrame, labels: DataFrame, stratum_col: str, id_col: str = "doc_id", label_col: str = "quality",
                 max_false_rejection: float = 0.02, error_level: float = 0.05) -> DataFrame:
    """For every stratum and rule, the strictest cutoff that is proven safe.

    Returns (stratum, rule, cutoff, n_good, n_rejected); ``n_rejected`` of the stratum's good
    documents fail at least one of its cutoffs. All rules together reject at most
    ``max_false_rejection`` of a stratum's good documents, except with probability
    ``error_level`` over all strata. A rule whose next cutoff isn't proven stays as it is, and the
    others go on. Only documents that pass the base rules and whose label is 1 count. Strata
    with too few of them get no cutoff.
    """
    loosest_first = [sorted(cutoffs, reverse=True) for _, cutoffs in RULES.values()]
    steps = [(k, level) for level in range(1, max(map(len, loosest_first)) + 1) for k, own in enumerate(loosest_first) if level <= len(own)]
    good = labels.where(F.col(label_col) == 1).select(F.col(id_col).alias("__id")).distinct()
    held = measured.where(~F.col("base_failed")).join(good, F.col(f"`{id_col}`") == F.col("__id"), "left_semi")
    # How many of each rule's cutoffs a document fails says which levels reject it.
    failed = [sum((F.when(F.expr(rate_of) > cutoff, 1).otherwise(0) for cutoff in cutoffs), F.lit(0)).alias(f"f{k}") for k, (rate_of, cutoffs) in enumerate(RULES.values())]
    names = [f"f{k}" for k in range(len(RULES))]
    cells = held.select(F.col(f"`{stratum_col}`").alias("stratum"), *failed).groupBy("stratum", *names).agg(F.count("*").alias("n"))
    # A stratum has at most as many cells as there are combinations of cutoffs.
    counts = cells.groupBy("stratum").agg(F.sum("n").alias("n_good"), F.collect_list(F.struct(*names, "n")).alias("__cells"))
    strata = cells.agg(F.count_distinct(F.struct("stratum")).alias("__strata"))

    rejects = " or ".join(f"c.f{k} + tried[{k}] > {len(own)}" for k, own in enumerate(loosest_first))
    levels = ", ".join(f"{x!r}D" for x in _error_levels(error_level, len(steps)))
    walk = f"""aggregate(array({", ".join(f"named_struct('rule', {k}, 'level', {level})" for k, level in steps)}),
        named_struct('levels', array_repeat(0, {len(RULES)}), 'open', array_repeat(true, {len(RULES)}), 'failures', 0, 'n_rejected', 0L),
        (w, step) -> case when not w.open[step.rule] then w else transform(
            transform(array(transform(w.levels, (l, k) -> if(k = step.rule, step.level, l))), tried ->
                named_struct('levels', tried, 'n_rejected', aggregate(__cells, 0L, (n, c) -> n + if({rejects}, c.n, 0L)))),
            t -> if({_binomial_tail_sql("t.n_rejected", "n_good", max_false_rejection)} <= array({levels})[w.failures] / __strata,
                named_struct('levels', t.levels, 'open', w.open, 'failures', w.failures, 'n_rejected', t.n_rejected),
                named_struct('levels', w.levels, 'open', transform(w.open, (o, k) -> o and k <> step.rule), 'failures', w.failures + 1, 'n_rejected', w.n_rejected)))[0] end)"""
    # One row with the number of strata.
    walked = counts.join(F.broadcast(strata)).select("stratum", "n_good", F.expr(walk).alias("__end"))
    chosen = F.array(*(F.struct(F.lit(rule).alias("rule"), F.get(F.array(*map(F.lit, own)), F.col("__end.levels")[k] - 1).alias("cutoff"))
                       for k, (rule, own) in enumerate(zip(RULES, loosest_first, strict=True))))
    return (walked.select("stratum", "n_good", F.col("__end.n_rejected").alias("n_rejected"), F.inline(chosen)).where("cutoff is not null")
            .select("stratum", "rule", "cutoff", "n_good", "n_rejected"))


def judge(measured: DataFrame, cutoffs: DataFrame, stratum_col: str) -> DataFrame:
    """Add ``kept``: the document passes the base rules and every cutoff of its stratum."""
    table = cutoffs.groupBy(F.col("stratum").alias("__stratum")).agg(
        *(F.min(F.when(F.col("rule") == rule, F.col("cutoff"))).alias(f"__{rule}") for rule in RULES))
    joined = measured.drop("kept").join(table, F.col(f"`{stratum_col}`").eqNullSafe(F.col("__stratum")), "left")
    over = F.lit(False)
    for rule, (rate_of, _) in RULES.items():
        over = over | F.coalesce(F.expr(rate_of) > F.col(f"__{rule}"), F.lit(False))
    return joined.withColumn("kept", ~F.col("base_failed") & ~over).drop("__stratum", *(f"__{rule}" for rule in RULES))


def judge_documents(docs: DataFrame, labels: DataFrame, stratum_col: str = "lang", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measures, ``text_code`` (a hash of the text) and ``kept`` of every document, without texts.

    The measures are written to the work folder first: learning the cutoffs and judging both read
    them, and a filter on them would otherwise be pushed into their expressions.
    """
    path = fresh_dir(docs.sparkSession, "quality-measures")
    coded = docs.withColumn("text_code", F.xxhash64(f"`{text_col}`"))
    measure(coded, text_col).drop(text_col).write.parquet(path)
    measured = docs.sparkSession.read.parquet(path)
    return judge(measured, safe_cutoffs(measured, labels, stratum_col, id_col), stratum_col)


def keep_good_documents(docs: DataFrame, labels: DataFrame, stratum_col: str = "lang", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that pass the quality rules, with their columns as they were."""
    judged = judge_documents(docs, labels, stratum_col, id_col, text_col)
    rejected = judged.where(~F.col("kept")).select(F.col(f"`{id_col}`").alias("__id"), F.col("text_code").alias("__code")).distinct()
    same = F.col(f"`{id_col}`").eqNullSafe(F.col("__id")) & (F.xxhash64(f"`{text_col}`") == F.col("__code"))
    return docs.join(rejected, same, "left_anti")
