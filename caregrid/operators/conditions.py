"""Condition (diagnosis episode) measures over the cleaned condition table.

Inputs are cleaned condition rows (``clean_conditions``): ``concept`` and
``tag`` parsed from the description.  An episode is active while its
``resolved_date`` is NULL; a *disorder* is a row whose tag is exactly
``disorder``.  Repeated rows count unless a measure says it deduplicates.

Rankings break ties by key in code-point order, so a cut never depends on
how the data happens to be partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caregrid.functions import columns as C
from caregrid.functions.ranking import top_k

def active() -> F.Column:
    """The episode is still open."""
    return F.col("resolved_date").isNull()


def resolved() -> F.Column:
    """The episode has ended."""
    return F.col("resolved_date").isNotNull()


def disorder() -> F.Column:
    """The row is tagged exactly ``disorder``."""
    return F.col("tag") == "disorder"


#: Episodes lasting this many days or more are chronic.
CHRONIC_DAYS = 90
#: Onsets within this many days of the as-of date are recent.
RECENT_DAYS = 30


def _days_to_cure() -> F.Column:
    return F.datediff("resolved_date", "onset_date")


def _groups(key: str) -> F.Column:
    """Number of groups of ``key`` with NULL as one group (as an aggregate)."""
    return F.count_distinct(F.col(key)) + F.coalesce(F.max(F.col(key).isNull().cast("int")), F.lit(0))


# --------------------------------------------------------------------------
# headline indicators


def condition_kpis(c: DataFrame, as_of=None, by: Sequence[str] = ()) -> DataFrame:
    """Active burden, recovery rate, recent onsets, totals, distinct concepts, chronic actives.

    ``by`` optionally names grouping columns; ``as_of`` may be a date or a
    date column.
    """
    as_of_d = C.as_of_date(as_of)
    n = F.count(F.lit(1))
    agg = c.groupBy(*by).agg(
        F.count_if(active()).alias("current_active_burden"),
        (F.count("resolved_date").cast("double") / F.greatest(n, F.lit(1)).cast("double") * 100.0).alias(
            "global_recovery_rate"
        ),
        F.count_if(F.col("onset_date") >= F.date_sub(as_of_d, RECENT_DAYS)).alias("admissions_last_30_days"),
        n.alias("total_diagnoses"),
        _groups("concept").alias("unique_conditions"),
        F.count_if(active() & (F.datediff(as_of_d, F.col("onset_date")) >= CHRONIC_DAYS)).alias(
            "chronic_condition_burden"
        ),
    )
    return agg.select(
        *by, "current_active_burden", "global_recovery_rate", "admissions_last_30_days",
        "total_diagnoses", F.col("unique_conditions").cast("long"), "chronic_condition_burden",
    )


def patient_complexity_score(c: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """ceil(mean distinct resolved concepts per patient with a resolved row)."""
    per_patient = c.filter(resolved()).groupBy(*by, "patient_id").agg(F.count_distinct("concept").alias("k"))
    agg = per_patient.groupBy(*by).agg(F.sum("k").alias("s"), F.count(F.lit(1)).alias("g"))
    return agg.select(*by, C.ceil_div("s", "g").cast("long").alias("patient_complexity_score"))


def average_time_to_cure(c: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """ceil(mean days from onset to resolution); 0 when nothing resolved."""
    days = F.when(resolved(), _days_to_cure())
    agg = c.groupBy(*by).agg(F.sum(days).alias("s"), F.count(days).alias("k"))
    return agg.select(*by, F.coalesce(C.ceil_div("s", "k"), F.lit(0)).cast("long").alias("average_time_to_cure"))


def mean_active_conditions(c: DataFrame) -> DataFrame:
    """ceil(mean active rows per patient with any); NULL when none is active."""
    agg = c.filter(active()).agg(F.count("onset_date").alias("s"), _groups("patient_id").alias("g"))
    return agg.select(C.ceil_div("s", "g").cast("long").alias("mean_active_conditions"))


# --------------------------------------------------------------------------
# rankings and distributions


def top_active_disorders(c: DataFrame, k: int = 10) -> DataFrame:
    """Active disorders with the most rows (rows with a patient)."""
    counts = c.filter(active() & disorder()).groupBy("concept").agg(F.count("patient_id").alias("n"))
    return top_k(counts, k, [F.col("n").desc(), F.col("concept").asc_nulls_last()]).select(
        "concept", "n", F.col("rank").cast("int")
    )


def chronic_vs_acute(c: DataFrame, as_of=None) -> DataFrame:
    """Disorder episodes lasting 90 days or more (open ones run to ``as_of``) vs the rest."""
    duration = F.datediff(F.coalesce(F.col("resolved_date"), C.as_of_date(as_of)), F.col("onset_date"))
    course = F.when(duration >= CHRONIC_DAYS, "chronic").otherwise("acute")
    counts = c.filter(disorder()).groupBy(course.alias("course")).agg(F.count("patient_id").alias("n"))
    return counts.withColumn("total", F.sum("n").over(Window.partitionBy()))


def disease_resolution_efficiency(c: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` fastest-resolving disorders, numbered slowest first.

    ``avg_days = floor(mean days to resolve)`` with 0 raised to 1.
    """
    per = c.filter(resolved() & disorder()).groupBy("concept").agg(
        F.count("patient_id").alias("frequency"),
        F.sum(_days_to_cure()).alias("s"),
        F.count(F.lit(1)).alias("m"),
    )
    days = C.floor_div("s", "m")
    per = per.select("concept", "frequency", F.when(days == 0, F.lit(1)).otherwise(days).cast("long").alias("avg_days"))
    fastest = per.orderBy(F.col("avg_days").asc(), F.col("frequency").desc(), F.col("concept").asc()).limit(k)
    slowest_first = Window.orderBy(F.col("avg_days").desc(), F.col("frequency").desc(), F.col("concept").asc())
    return fastest.withColumn("rank", F.row_number().over(slowest_first).cast("int"))


def top_recurring_disorders(c: DataFrame, k: int = 10) -> DataFrame:
    """Disorders that the most patients have recorded more than once."""
    pairs = (
        c.filter(disorder() & F.col("patient_id").isNotNull())
        .groupBy("patient_id", "concept")
        .agg(F.count(F.lit(1)).alias("r"))
    )
    counts = pairs.filter(F.col("r") >= 2).groupBy("concept").agg(F.count(F.lit(1)).alias("patients"))
    return top_k(counts, k, [F.col("patients").desc(), F.col("concept").asc()]).select(
        "concept", "patients", F.col("rank").cast("int")
    )


def comorbidity_distribution(c: DataFrame) -> DataFrame:
    """Histogram of active disorder rows per patient (patients with none absent)."""
    per = (
        c.filter(active() & disorder() & F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(F.count(F.lit(1)).alias("n_conditions"))
    )
    return per.groupBy("n_conditions").agg(F.count(F.lit(1)).alias("patients"))


def clinical_gravity(c: DataFrame, k: int = 15) -> DataFrame:
    """Concepts whose active rows sit in patients with the most other active concepts.

    A patient's load is its number of distinct active concepts; the score
    is the mean of ``load - 1`` over the concept's active rows, rounded
    half up.  Rows are first collapsed to (patient, concept) counts, so the
    per-patient window sees at most one row per concept.
    """
    pairs = (
        c.filter(active() & F.col("patient_id").isNotNull())
        .groupBy("patient_id", "concept")
        .agg(F.count(F.lit(1)).alias("r"))
    )
    with_load = pairs.withColumn("load", F.count("concept").over(Window.partitionBy("patient_id")))
    per = with_load.groupBy("concept").agg(
        F.sum(F.col("r") * (F.col("load") - 1)).alias("s"), F.sum("r").alias("m")
    )
    scored = per.select("concept", C.round_half_up_div("s", "m").cast("long").alias("score"))
    return top_k(scored, k, [F.col("score").desc(), F.col("concept").asc_nulls_last()]).select(
        "concept", "score", F.col("rank").cast("int")
    )


def incidence_velocity(c: DataFrame) -> DataFrame:
    """Onsets per concept and calendar month, all years pooled."""
    rows = c.filter(
        F.col("onset_date").isNotNull() & F.col("concept").isNotNull() & (F.col("concept") != "")
    )
    counts = rows.groupBy("concept", F.month("onset_date").alias("month")).agg(F.count(F.lit(1)).alias("n"))
    return counts.select("concept", F.col("month").cast("int"), C.month_name("month").alias("month_name"), "n")


def search_incidence(incidence: DataFrame, text: str = "infection") -> DataFrame:
    """Incidence series of concepts containing ``text``, ignoring case."""
    return incidence.filter(F.lower(F.col("concept")).contains(text.lower())).orderBy("concept", "month")


def age_based_burden(c: DataFrame, p: DataFrame) -> DataFrame:
    """Condition rows by decade of age at onset (0-119), once per matching patient row.

    Both sides are collapsed first, conditions to (patient, onset) counts
    and patients to (patient, birth date) multiplicities, so the join moves
    far fewer rows than the tables hold.  The join strategy is left to
    adaptive execution, which broadcasts the patient side only when its
    measured size allows.
    """
    onsets = (
        c.filter(F.col("patient_id").isNotNull())
        .groupBy("patient_id", "onset_date")
        .agg(F.count(F.lit(1)).alias("k"))
    )
    births = (
        p.filter(F.col("patient_id").isNotNull())
        .groupBy("patient_id", "birth_date")
        .agg(F.count(F.lit(1)).alias("m"))
    )
    joined = onsets.join(births, "patient_id")
    age = F.floor(F.datediff("onset_date", "birth_date") / C.DAYS_PER_YEAR)
    rows = joined.withColumn("age", age).filter(F.col("age").between(0, 119))
    counts = rows.groupBy((F.floor(F.col("age") / 10) * 10).cast("int").alias("age_from")).agg(
        F.sum(F.col("k") * F.col("m")).alias("n")
    )
    label = F.concat(F.col("age_from").cast("string"), F.lit("-"), (F.col("age_from") + 9).cast("string"))
    return counts.select("age_from", label.alias("age_band"), F.col("n").cast("long"))


def disorder_profile(c: DataFrame) -> DataFrame:
    """Per disorder: rows, active rows, patients, recurring patients, days to resolve."""
    per_pair = c.filter(disorder()).groupBy("concept", "patient_id").agg(
        F.count(F.lit(1)).alias("k"),
        F.count_if(active()).alias("active"),
        F.sum(F.when(resolved(), _days_to_cure())).alias("days"),
        F.count("resolved_date").alias("resolved"),
    )
    agg = per_pair.groupBy("concept").agg(
        F.sum("k").alias("n_rows"),
        F.sum("active").alias("active_rows"),
        F.count("patient_id").alias("patients"),
        F.count_if(F.col("patient_id").isNotNull() & (F.col("k") >= 2)).alias("recurring_patients"),
        F.sum("days").alias("days"),
        F.sum("resolved").alias("resolved"),
    )
    return agg.select(
        "concept", "n_rows", "active_rows", "patients", "recurring_patients",
        C.floor_div("days", "resolved").cast("long").alias("avg_days_to_resolve"),
    )


# --------------------------------------------------------------------------
# pairs and sequences


def comorbidity_pairs(c: DataFrame) -> DataFrame:
    """For each concept pair a < b, the number of patients who had both.

    Each patient's distinct concepts are gathered once and paired in place, so
    the work per patient is bounded by the concept vocabulary, not by how many
    episodes it has.  The pairs are counted map-side before the shuffle, which
    also absorbs very common concepts.
    """
    per_patient = c.filter(F.col("patient_id").isNotNull()).groupBy("patient_id")
    per_patient = per_patient.agg(F.collect_set("concept").alias("concepts"))
    first = per_patient.select(F.explode("concepts").alias("concept_a"), "concepts")
    pairs = first.select("concept_a", F.explode("concepts").alias("concept_b"))
    pairs = pairs.filter(F.col("concept_a") < F.col("concept_b"))
    return pairs.groupBy("concept_a", "concept_b").agg(F.count(F.lit(1)).alias("patients"))


def top_comorbidity_pairs(pairs: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` most shared pairs, labelled ``A + B`` and scaled to the largest."""
    top = top_k(pairs, k, [F.col("patients").desc(), F.col("concept_a").asc(), F.col("concept_b").asc()])
    return top.select(
        F.concat_ws(" + ", "concept_a", "concept_b").alias("pair"),
        "patients",
        (F.col("patients").cast("double") / F.max("patients").over(Window.partitionBy()).cast("double") * 100.0).alias(
            "pct_of_top"
        ),
        F.col("rank").cast("int"),
    )


def concept_pair_grid(c: DataFrame, blocks: int = 16) -> DataFrame:
    """For every ordered pair of different concepts, the product of their row counts.

    Concepts are dealt into ``blocks``, and each pair of blocks is joined by itself.  The
    output, one row per ordered pair as the measure defines, is so produced by
    many tasks, none of which holds the whole vocabulary.
    """
    counts = c.groupBy("concept").agg(F.count(F.lit(1)).alias("k"))
    own = F.pmod(F.xxhash64("concept"), F.lit(blocks)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    a = counts.select(F.col("concept").alias("concept_a"), F.col("k").alias("k_a"), own.alias("i"), every.alias("j"))
    b = counts.select(F.col("concept").alias("concept_b"), F.col("k").alias("k_b"), every.alias("i"), own.alias("j"))
    grid = a.join(b, ["i", "j"]).filter(~F.col("concept_a").eqNullSafe(F.col("concept_b")))
    return grid.select("concept_a", "concept_b", (F.col("k_a") * F.col("k_b")).alias("n"))


def disease_transitions(c: DataFrame, max_days: int = 365, slices: int = 4) -> DataFrame:
    """Directed concept transitions within ``max_days`` in the same patient.

    Over distinct (patient, concept, onset), counts every pair of different
    concepts whose second onset is 1 to ``max_days`` days after the first.
    Rows are dealt to tasks by patient once.  There each patient's entries are
    gathered in buckets of ``ceil(max_days / slices)`` days, and a bucket is
    paired only with those that can hold onsets up to ``max_days`` later, so a
    long history never pairs every episode with every other, and few of the
    candidate pairs fall outside the range (about one in ``slices + 1``).
    The pairs are counted per (src, dst) map-side before any shuffle, so the
    network carries at most one partial count per concept pair and task.
    """
    width = -(-max_days // slices)
    reach = -(-max_days // width)
    day = F.datediff("onset_date", F.lit("1970-01-01").cast("date"))
    buckets = (
        c.filter(F.col("patient_id").isNotNull() & F.col("onset_date").isNotNull())
        .select("patient_id", "concept", "onset_date")
        .repartition("patient_id")
        .select("patient_id", F.floor(day / width).cast("long").alias("win"), F.struct("concept", day.alias("day")).alias("entry"))
        .groupBy("patient_id", "win")
        .agg(F.collect_set("entry").alias("entries"))
    )
    ahead = Window.partitionBy("patient_id").orderBy("win").rangeBetween(0, reach)
    near = buckets.select("entries", F.flatten(F.collect_list("entries").over(ahead)).alias("near"))
    pairs = near.select(F.explode("entries").alias("a"), "near").select("a", F.explode("near").alias("b"))
    gap = F.col("b.day") - F.col("a.day")
    pairs = pairs.select(F.col("a.concept").alias("src"), F.col("b.concept").alias("dst"), gap.alias("gap")).filter(
        F.col("gap").between(1, max_days) & ~F.col("src").eqNullSafe(F.col("dst"))
    )
    edges = pairs.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    out_total = F.sum("n").over(Window.partitionBy("src"))
    edges = edges.withColumn(
        "probability", C.round_half_up(F.col("n").cast("double") / out_total.cast("double"), 2)
    )
    order = Window.orderBy(
        F.col("n").desc(), F.col("probability").desc(), F.col("src").asc_nulls_last(), F.col("dst").asc_nulls_last()
    )
    return edges.withColumn("rank", F.row_number().over(order).cast("long"))


def transition_network(edges: DataFrame, limit: int = 50) -> DataFrame:
    """The first ``limit`` ranked transitions (clamped to 5..200), flagged strong above 0.5."""
    limit = max(5, min(200, int(limit)))
    return edges.filter(F.col("rank") <= limit).withColumn("strong", F.col("probability") > 0.5)


def transition_nodes(network: DataFrame) -> DataFrame:
    """The distinct concepts at either end of the network's edges."""
    ends = network.select(F.col("src").alias("node")).union(network.select(F.col("dst").alias("node")))
    return ends.distinct()


def transition_neighbours(network: DataFrame, concept: str | None = None) -> DataFrame:
    """Edges of the network touching ``concept`` (default: the rank-1 source).

    The network is built once: the default is looked up among its few kept edges.
    """
    first = F.max(F.when(F.col("rank") == 1, F.col("src"))).over(Window.partitionBy())
    target = first if concept is None else F.lit(concept)

    def end(near: str, far: str, direction: str) -> Column:
        return F.struct(F.col(near).alias("touched"), F.col(far).alias("neighbour"), F.lit(direction).alias("direction"))

    ends = F.inline(F.array(end("src", "dst", "out"), end("dst", "src", "in")))
    edges = network.withColumn("target", target).select("target", ends, "n", "probability")
    return edges.filter("touched = target").select("neighbour", "direction", "n", "probability")


def recurrence_gap(c: DataFrame) -> DataFrame:
    """Mean days from one episode's end to the next onset of the same concept.

    Episodes of a (patient, concept) are ordered by onset, then resolution
    with NULLs last; a gap after an unresolved episode is undefined.  Only
    positive gaps count; the mean is truncated toward zero.

    Rows are dealt to tasks by patient once, and identical episodes are
    collapsed with their multiplicity ``k``; they are adjacent in the order, so
    each of the other ``k - 1`` copies has the gap ``onset - resolved`` of its twin.
    """
    rows = c.select("patient_id", "concept", "onset_date", "resolved_date").repartition("patient_id")
    episodes = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("k"))
    order = [F.col("onset_date").asc_nulls_last(), F.col("resolved_date").asc_nulls_last()]
    prev = F.lag("resolved_date").over(Window.partitionBy("patient_id", "concept").orderBy(*order))
    gaps = episodes.withColumn("prev", prev).select(
        "concept",
        "k",
        F.datediff(F.col("onset_date"), F.col("prev")).alias("g1"),
        F.datediff(F.col("onset_date"), F.col("resolved_date")).alias("g2"),
    )
    kept_first = F.col("g1") > 0
    kept_twin = (F.col("g2") > 0) & (F.col("k") > 1)
    agg = gaps.groupBy("concept").agg(
        (
            F.sum(F.when(kept_first, F.col("g1")).otherwise(0))
            + F.sum(F.when(kept_twin, F.col("g2") * (F.col("k") - 1)).otherwise(0))
        ).alias("s"),
        (
            F.count_if(kept_first)
            + F.sum(F.when(kept_twin, F.col("k") - 1).otherwise(0))
        ).alias("n"),
    )
    return agg.filter(F.col("n") > 0).select("concept", C.trunc_div("s", "n").cast("long").alias("avg_gap_days"))


def transition_rank(
    edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, check_every: int = 10
) -> DataFrame:
    """Stationary visit share of a damped random walk along transitions.

    A transition ``u -> v`` is taken with weight ``n(u, v) / out(u)``; from a
    concept without outgoing transitions the walk restarts anywhere.  Such
    restarts only rescale the result, so the steps

        y(v) = 1 / N + damping * sum over u -> v of y(u) * weight

    run over the real transitions alone, and the fixed point is divided by its
    sum.  Every step shrinks the change by ``damping`` at least, so the
    iteration ends for any damping below 1: at a change that bounds the error
    by ``tol``, measured every ``check_every`` steps, where a reliable
    checkpoint cuts the lineage.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    # Kept once: the steps below read the transitions several times.
    e = edges.select("src", "dst", F.col("n").cast("double").alias("n")).checkpoint()
    names = e.select(F.col("src").alias("concept")).union(e.select(F.col("dst").alias("concept"))).distinct()
    names = names.withColumn("node", F.row_number().over(Window.orderBy("concept"))).checkpoint()
    count = names.count()
    if not count:
        return names.select("concept", F.lit(0.0).alias("rank"))
    out = e.groupBy("src").agg(F.sum("n").alias("out"))
    start = F.lit(1.0 / count)
    links = (
        e.join(out, "src")
        .join(names.select(F.col("concept").alias("src"), F.col("node").alias("u")), "src")
        .join(names.select(F.col("concept").alias("dst"), F.col("node").alias("v")), "dst")
        .select("u", "v", (F.col("n") / F.col("out") * damping).alias("w"))
        # A link of weight 0 keeps concepts that no transition reaches.
        .unionByName(names.select(F.col("node").alias("u"), F.col("node").alias("v"), F.lit(0.0).alias("w")))
        .checkpoint()
    )
    y, step = names.select("node", start.alias("y")), 0
    while True:
        before, step = y, step + 1
        moved = before.join(links, before["node"] == links["u"]).groupBy(F.col("v").alias("node"))
        y = moved.agg((start + F.sum(F.col("y") * F.col("w"))).alias("y"))
        if step % check_every == 0:
            y = y.checkpoint()
            change = y.join(before.withColumnRenamed("y", "old"), "node").agg(F.sum(F.abs(F.col("y") - F.col("old"))))
            if change.first()[0] < tol * (1 - damping):
                break
        elif step % check_every == check_every - 1:
            y = y.checkpoint()
    total = y.agg(F.sum("y")).first()[0]
    return y.join(names, "node").select("concept", (F.col("y") / total).alias("rank"))
