"""Patient population measures over the cleaned patient table.

Inputs are cleaned patient rows (``clean_patients``).  Row counts are rows,
not distinct people: re-exported records count again, as they do in the
dashboards these measures feed.  Ages are whole years,
``trunc(days / 365.25)``, taken at death for the dead and at ``as_of`` for
the living.

Every measure is one aggregation plan.  Measures that need a grid of bins,
bands or years build it from the data or from a handful of literal axis
values and never loop in Python over keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caregrid.functions import columns as C
from caregrid.functions.ranking import global_positions, magnitude_bucket

def alive() -> F.Column:
    """The record carries no death date."""
    return F.col("death_date").isNull()


#: Upper edges of the five-year bins of the survival curve: 5, 10, ..., 85.
SURVIVAL_BINS = list(range(5, 90, 5))
#: Number of five-year wealth bands: 0-5, 6-10, ..., 81-85.
WEALTH_BANDS = 17
#: Bands of the mortality matrix chart: Q0 .. Q9.
MATRIX_BANDS = 10


def age_years(as_of=None) -> F.Column:
    """Whole-year age at death, or at ``as_of`` for the living."""
    end = F.coalesce(F.col("death_date"), C.as_of_date(as_of))
    return C.whole_years("birth_date", end)


# --------------------------------------------------------------------------
# headline indicators


def headline_kpis(p: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Record count, share alive, males per 100 females, married and doctorate shares.

    ``by`` optionally names grouping columns (one row per group instead of
    one row); the indicator definitions are unchanged.
    """
    n = F.count(F.lit(1))
    n_alive = F.count_if(alive())
    males = F.count_if(F.col("gender") == "M")
    females = F.count_if(F.col("gender") == "F")
    married = F.count_if(F.col("marital_status") == "M")
    doctors = F.count_if(F.col("doctorate").isNotNull() & (F.col("doctorate") != "No doctorate"))
    agg = p.groupBy(*by).agg(
        n.alias("n"), n_alive.alias("alive"), males.alias("m"), females.alias("f"),
        married.alias("married"), doctors.alias("doctors"),
    )

    def share(part: str) -> F.Column:
        return F.coalesce(C.round_half_up(C.percent(part, "n"), 1), F.lit(0.0))

    return agg.select(
        *by,
        F.col("n").alias("total_patients"),
        C.trunc_long(C.percent("alive", "n")).alias("active_patient_rate"),
        C.trunc_long(C.percent("m", "f")).alias("gender_balance_ratio"),
        share("married").alias("married_rate"),
        share("doctors").alias("higher_education_rate"),
    )


def _living_income() -> F.Column:
    return F.when(alive() & F.col("income").isNotNull(), F.col("income"))


def mean_family_income(p: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean income of living patients, truncated toward zero (exact)."""
    inc = _living_income()
    agg = p.groupBy(*by).agg(F.sum(inc.cast("decimal(38,0)")).alias("s"), F.count(inc).alias("k"))
    return agg.select(*by, C.trunc_div("s", "k").cast("long").alias("mean_family_income"))


def median_family_income(
    p: DataFrame, exact: bool = False, accuracy: int = 100_000, by: Sequence[str] = ()
) -> DataFrame:
    """Median income of living patients, as an income that occurs.

    The default uses Spark's mergeable quantile sketch, whose rank error is
    at most ``m / accuracy``; ``exact=True`` takes the value at position
    ``ceil(m / 2)``, which needs all values of the group in one task.
    """
    rows = p.withColumn("_living_income", _living_income())
    if exact:
        med = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY _living_income)")
    else:
        med = F.percentile_approx("_living_income", 0.5, accuracy)
    return rows.groupBy(*by).agg(med.cast("long").alias("median_family_income"))


def avg_patient_age(p: DataFrame, as_of=None, by: Sequence[str] = ()) -> DataFrame:
    """Mean fractional age of the living on ``as_of``, 1 decimal; 0.0 if none."""
    days = F.datediff(C.as_of_date(as_of), F.col("birth_date"))
    age = F.when(alive() & F.col("birth_date").isNotNull(), days / C.DAYS_PER_YEAR)
    return p.groupBy(*by).agg(F.coalesce(C.round_half_up(F.avg(age), 1), F.lit(0.0)).alias("avg_patient_age"))


def _dependence_value(dependants, working) -> F.Column:
    ratio = F.col(dependants).cast("double") / F.greatest(F.col(working), F.lit(1)).cast("double")
    return C.trunc_long(ratio * 100.0)


def economic_dependence_ratio(p: DataFrame, as_of=None) -> DataFrame:
    """Dependants (under 20 or over 64) per 100 of working age (20-64)."""
    age = age_years(as_of)
    rows = p.filter(F.col("birth_date").isNotNull())
    agg = rows.agg(
        F.count_if(age.between(20, 64)).alias("working"),
        F.count_if((age < 20) | (age > 64)).alias("dependants"),
    )
    return agg.select(_dependence_value("dependants", "working").alias("economic_dependence_ratio"))


def _gini_simpson(n_col: str, counts_col: str) -> F.Column:
    """trunc((1 - sum (k/n)^2) * 100) over an array of group sizes."""
    n = F.col(n_col).cast("double")
    sq = F.aggregate(F.col(counts_col), F.lit(0.0), lambda acc, k: acc + F.pow(k.cast("double") / n, 2))
    return F.when(F.col(n_col) > 0, C.trunc_long((F.lit(1.0) - sq) * 100.0))


def cultural_diversity_score(p: DataFrame) -> DataFrame:
    """Gini-Simpson diversity of race (exact values, NULL a group), 0-100.

    Rows are first counted per race; the final step folds one array of
    those counts, one entry per race value, not per patient.
    """
    groups = p.groupBy("race").agg(F.count(F.lit(1)).alias("k"))
    one = groups.agg(F.sum("k").alias("n"), F.collect_list("k").alias("ks"))
    return one.select(_gini_simpson("n", "ks").alias("cultural_diversity_score"))


def mortality_rate(p: DataFrame) -> DataFrame:
    """Percent of records with a death date, unrounded."""
    return p.agg(C.percent(F.count("death_date"), F.count(F.lit(1))).alias("mortality_rate"))


def age_wealth_correlation(p: DataFrame, as_of=None) -> DataFrame:
    """Pearson correlation of whole-year age and income; NULL when degenerate."""
    rows = p.filter(F.col("birth_date").isNotNull() & F.col("income").isNotNull())
    rows = rows.select(age_years(as_of).cast("double").alias("age"), F.col("income").cast("double").alias("income"))
    r = F.try_divide(
        F.covar_pop("age", "income"),
        F.stddev_pop("age") * F.stddev_pop("income"),
    )
    return rows.agg(r.alias("age_wealth_correlation"))


def income_inequality_index(p: DataFrame) -> DataFrame:
    """Gini coefficient of income, true and dense-rank variants.

    Works on distinct incomes ``x`` with multiplicity ``f``.  With ``b``
    rows below ``x`` and dense rank ``d``, the pairwise sum
    ``sum |x_i - x_j|`` equals ``2 * sum x f (2b + f - n)``, so
    ``gini = sum x f (2b + f - n) / (n S)`` and
    ``gini_dense_rank = 2 sum x f d / (n S) - (n + 1) / n``.  Positions come
    from a bucketed ranking, so no task sorts all incomes.
    """
    values = (
        p.filter(F.col("income").isNotNull())
        .groupBy("income")
        .agg(F.count(F.lit(1)).alias("f"))
    )
    ranked = global_positions(
        values, magnitude_bucket(F.col("income"), 256), [F.col("income")], F.col("f"), "d", "b"
    )
    x = F.col("income").cast("decimal(20,0)")
    f = F.col("f").cast("decimal(20,0)")
    agg = ranked.agg(
        F.sum("f").alias("n"),
        F.sum(x * f).alias("s"),
        F.sum(x * f * F.col("d").cast("decimal(20,0)")).alias("xfd"),
        F.sum(x * f * F.col("b").cast("decimal(20,0)")).alias("xfb"),
        F.sum(x * f * f).alias("xff"),
    )
    n = F.col("n").cast("double")
    s = F.col("s").cast("double")
    ok = (F.col("n") > 0) & (F.col("s") != 0)
    # sum x f (2b + f - n) = 2 xfb + xff - n S
    pair_term = (F.col("xfb") * 2 + F.col("xff") - F.col("n").cast("decimal(20,0)") * F.col("s")).cast("double")
    return agg.select(
        F.when(ok, F.col("xfd").cast("double") * 2.0 / (n * s) - (n + 1.0) / n).alias("gini_dense_rank"),
        F.when(ok, pair_term / (n * s)).alias("gini"),
    )


# --------------------------------------------------------------------------
# curves and grids


def survival_curve(p: DataFrame, as_of=None) -> DataFrame:
    """Step-wise survival by gender over five-year bins (as the dashboard draws it).

    For bin ``b``: ``at_risk`` counts rows aged ``b`` or more, ``deaths`` the
    dead aged ``b-5 < age <= b``; ``step = round(1 - deaths / max(at_risk, 1), 2)``
    and ``survival = round(previous * step, 3)`` from 1.  This divides by
    those who reached the bin's end, so it is not a Kaplan-Meier estimate:
    a step can be zero or negative, and deaths at age 0 fall in no bin.
    Patient rows are first reduced to an (gender, age, dead) histogram of a
    few hundred rows; the 34 cells are sums over that histogram.
    """
    hist = (
        p.filter(F.col("birth_date").isNotNull() & F.col("gender").isin("M", "F"))
        .groupBy("gender", age_years(as_of).alias("age"), F.col("death_date").isNotNull().alias("dead"))
        .agg(F.count(F.lit(1)).alias("k"))
    )
    age, dead, k = F.col("age"), F.col("dead"), F.col("k")

    def total(rows: F.Column) -> F.Column:
        return F.coalesce(F.sum(F.when(rows, k)), F.lit(0))

    cells = []
    for g in ("M", "F"):
        is_g = F.col("gender") == g
        at_risk = F.array(*[total(is_g & (age >= b)) for b in SURVIVAL_BINS])
        deaths = F.array(*[total(is_g & dead & (age > b - 5) & (age <= b)) for b in SURVIVAL_BINS])
        cells += [at_risk.cast("array<bigint>").alias(f"r_{g}"), deaths.cast("array<bigint>").alias(f"d_{g}")]
    one = hist.agg(*cells)
    per_gender = one.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(g).alias("gender"), F.col(f"r_{g}").alias("r"), F.col(f"d_{g}").alias("d"))
                    for g in ("M", "F")
                ]
            )
        ).alias("g")
    ).select("g.*")
    steps = F.transform(
        F.arrays_zip("r", "d"),
        lambda z: C.round_half_up(
            F.lit(1.0) - z["d"].cast("double") / F.greatest(z["r"], F.lit(1)).cast("double"), 2
        ),
    )
    survival = F.aggregate(
        steps,
        F.struct(F.lit(1.0).alias("prev"), F.array().cast("array<double>").alias("out")),
        lambda acc, s: F.struct(
            C.round_half_up(acc["prev"] * s, 3).alias("prev"),
            F.concat(acc["out"], F.array(C.round_half_up(acc["prev"] * s, 3))).alias("out"),
        ),
        lambda acc: acc["out"],
    )
    with_curve = per_gender.withColumns(
        {"s": survival, "age_bin": F.array(*[F.lit(b) for b in SURVIVAL_BINS])}
    )
    return with_curve.select(
        "gender", F.explode(F.arrays_zip("age_bin", "r", "d", "s")).alias("z")
    ).select(
        "gender",
        F.col("z.age_bin").cast("int").alias("age_bin"),
        F.col("z.r").alias("at_risk"),
        F.col("z.d").alias("deaths"),
        F.col("z.s").alias("survival"),
    )


def survival_by_gender(curve: DataFrame) -> DataFrame:
    """The survival curve with males and females side by side, in percent."""
    return curve.groupBy("age_bin").agg(
        (F.max(F.when(F.col("gender") == "M", F.col("survival"))) * 100.0).alias("male_pct"),
        (F.max(F.when(F.col("gender") == "F", F.col("survival"))) * 100.0).alias("female_pct"),
    )


def _city_race_counts(p: DataFrame) -> DataFrame:
    return p.groupBy("city", "race").agg(F.count(F.lit(1)).alias("n"))


def _with_city_entropy(counts: DataFrame) -> DataFrame:
    """Add each city's race entropy to per-(city, race) counts."""
    city = Window.partitionBy("city")
    share = F.col("n").cast("double") / F.sum("n").over(city).cast("double")
    return counts.withColumn("_h", -share * F.log2(share)).withColumn(
        "entropy", C.round_half_up(F.sum("_h").over(city), 3)
    ).drop("_h")


def demographic_entropy(p: DataFrame) -> DataFrame:
    """Shannon entropy (bits, 3 decimals) of race within each city.

    NULL city and NULL race are ordinary groups.  The windows run over the
    per-(city, race) counts, never over patient rows.
    """
    return _with_city_entropy(_city_race_counts(p)).select("city", "race", "n", "entropy")


def city_population_profile(p: DataFrame) -> DataFrame:
    """One row per city: size, deaths, mortality, living mean income, race entropy."""
    alive_income = F.when(alive(), F.col("income"))
    counts = p.groupBy("city", "race").agg(
        F.count(F.lit(1)).alias("n"),
        F.count("death_date").alias("dead"),
        F.sum(alive_income.cast("decimal(38,0)")).alias("inc_sum"),
        F.count(alive_income).alias("inc_n"),
    )
    per_race = _with_city_entropy(counts)
    agg = per_race.groupBy("city").agg(
        F.sum("n").alias("patients"),
        F.sum("dead").alias("deaths"),
        F.sum("inc_sum").alias("inc_sum"),
        F.sum("inc_n").alias("inc_n"),
        F.max("entropy").alias("entropy"),
    )
    return agg.select(
        "city",
        "patients",
        "deaths",
        C.round_half_up(C.percent("deaths", "patients"), 2).alias("mortality_rate"),
        C.trunc_div("inc_sum", "inc_n").cast("long").alias("mean_income"),
        "entropy",
    )


def wealth_trajectory(p: DataFrame, as_of=None) -> DataFrame:
    """Mean income and mean income per year of age, by five-year band up to 85.

    Seventeen bands, ``0-5`` then ``6-10`` ... ``81-85``; a band without
    values reads 0.  ``velocity = ceil(income / age)`` is undefined at age 0.
    """
    age = age_years(as_of)
    rows = p.filter(F.col("birth_date").isNotNull()).select(age.alias("age"), "income")
    rows = rows.filter(F.col("age").between(0, 85))
    band = F.greatest(C.ceil_div(F.col("age"), F.lit(5)) - 1, F.lit(0))
    velocity = F.when(F.col("age") != 0, C.ceil_div(F.col("income"), F.col("age")))
    agg = rows.groupBy(band.alias("band")).agg(
        F.sum(F.col("income").cast("decimal(38,0)")).alias("inc_s"),
        F.count("income").alias("inc_n"),
        F.sum(velocity.cast("decimal(38,0)")).alias("vel_s"),
        F.count(velocity).alias("vel_n"),
    )
    grid = p.sparkSession.range(WEALTH_BANDS).select(F.col("id").alias("band"))
    out = grid.join(F.broadcast(agg), "band", "left")
    lo = F.when(F.col("band") == 0, F.lit(0)).otherwise(F.col("band") * 5 + 1)
    hi = F.col("band") * 5 + 5
    return out.select(
        F.concat(lo.cast("string"), F.lit("-"), hi.cast("string")).alias("age_band"),
        F.coalesce(C.trunc_div("inc_s", "inc_n").cast("long"), F.lit(0).cast("long")).alias("avg_income"),
        F.coalesce(C.trunc_div("vel_s", "vel_n").cast("long"), F.lit(0).cast("long")).alias("avg_velocity"),
    )


def mortality_by_income(p: DataFrame) -> DataFrame:
    """Share of dead per race and equal-width income band starting at zero.

    ``w = ceil((max - min) / 10)``; band ``Q0 = [0, w]`` and
    ``Qi = [i*w + 1, (i+1)*w]`` up to ``floor(max / w)``, so bands can be
    many more than ten.  Equal incomes (``w = 0``) give one band
    ``[0, max]``.  Every race except ``other`` gets a row for every band.
    The bounds are scalar subqueries, evaluated once, not joins.
    """
    inc = F.col("income")
    bounds = p.agg(F.min(inc).alias("lo"), F.max(inc).alias("hi"))
    w = bounds.select(C.ceil_div(F.col("hi") - F.col("lo"), F.lit(10))).scalar()
    hi = bounds.select(F.col("hi")).scalar()
    last_band = F.when(w == 0, F.lit(0)).otherwise(C.floor_div(hi, w))
    band_of = F.when(w == 0, F.lit(0)).otherwise(F.greatest(C.ceil_div(inc, w) - 1, F.lit(0)))
    rows = p.filter(F.col("race").isNotNull() & (F.col("race") != "other") & (inc >= 0))
    cells = rows.withColumn("i", band_of.cast("long")).groupBy("race", "i").agg(
        F.count(F.lit(1)).alias("total"), F.count("death_date").alias("dead")
    )
    races = p.filter(F.col("race").isNotNull() & (F.col("race") != "other")).select("race").distinct()
    grid = races.select("race", F.explode(F.sequence(F.lit(0).cast("long"), last_band.cast("long"))).alias("i"))
    out = grid.join(cells, ["race", "i"], "left")
    band_lo = F.when(F.col("i") == 0, F.lit(0)).otherwise(F.col("i") * w + 1)
    band_hi = F.when(w == 0, hi).otherwise((F.col("i") + 1) * w)
    prob = F.coalesce(F.col("dead"), F.lit(0)).cast("double") / F.greatest(
        F.coalesce(F.col("total"), F.lit(0)), F.lit(1)
    ).cast("double")
    return out.select(
        "race",
        F.concat(F.lit("Q"), F.col("i").cast("string")).alias("band"),
        band_lo.cast("long").alias("band_lo"),
        band_hi.cast("long").alias("band_hi"),
        C.round_half_up(prob, 3).alias("probability"),
    )


def mortality_matrix(hazard: DataFrame) -> DataFrame:
    """Mortality by band and race in percent, over exactly the bands Q0..Q9."""
    races = hazard.select("race").distinct()
    grid = races.select(
        "race",
        F.explode(F.array(*[F.lit(f"Q{i}") for i in range(MATRIX_BANDS)])).alias("band"),
    )
    out = grid.join(hazard.select("race", "band", "probability"), ["race", "band"], "left")
    return out.select(
        "band", "race", F.coalesce(F.col("probability") * 100.0, F.lit(0.0)).alias("pct")
    )


# --------------------------------------------------------------------------
# yearly trends


def _trend_years(as_of, years: int) -> tuple[int, int]:
    y = C.to_date(as_of).year
    return y - years, y - 1


def _year_grid(p: DataFrame, as_of, years: int) -> DataFrame:
    first, last = _trend_years(as_of, years)
    return p.sparkSession.range(first, last + 1).select(F.col("id").cast("int").alias("year"))


def _cohort_years(as_of, years: int, death_inclusive: bool) -> F.Column:
    """Years of the trend window in which a row belongs to the cohort.

    Born in or before the year, and alive at its end (or, with
    ``death_inclusive``, dying in or after it).
    """
    first, last = _trend_years(as_of, years)
    start = F.greatest(F.year("birth_date"), F.lit(first))
    dy = F.year("death_date") if death_inclusive else F.year("death_date") - 1
    stop = F.least(F.coalesce(dy, F.lit(last)), F.lit(last))
    return F.when(start <= stop, F.sequence(start, stop)).otherwise(F.array().cast("array<int>"))


def economic_dependence_trend(p: DataFrame, as_of=None, years: int = 10) -> DataFrame:
    """Dependence ratio for each of the ``years`` years before ``as_of``'s year.

    The cohort of year Y is born in or before Y and alive at its end; age is
    taken on 31 December of Y.  Each row joins the cohorts of the years it
    spans in one pass; an empty cohort reads 0.
    """
    rows = p.filter(F.col("birth_date").isNotNull()).select(
        "birth_date", F.explode(_cohort_years(as_of, years, False)).alias("year")
    )
    age = C.whole_years("birth_date", F.make_date(F.col("year"), F.lit(12), F.lit(31)))
    agg = rows.groupBy("year").agg(
        F.count_if(age.between(20, 64)).alias("working"),
        F.count_if((age < 20) | (age > 64)).alias("dependants"),
    )
    out = _year_grid(p, as_of, years).join(agg, "year", "left")
    return out.select(
        "year",
        F.coalesce(_dependence_value("dependants", "working"), F.lit(0).cast("long")).alias("value"),
    )


def cultural_diversity_trend(p: DataFrame, as_of=None, years: int = 10) -> DataFrame:
    """Gini-Simpson race diversity of each year's surviving cohort.

    Counts per (year, race) are folded per year; each year's array holds
    one entry per race value.
    """
    rows = p.filter(F.col("birth_date").isNotNull()).select(
        "race", F.explode(_cohort_years(as_of, years, False)).alias("year")
    )
    groups = rows.groupBy("year", "race").agg(F.count(F.lit(1)).alias("k"))
    per_year = groups.groupBy("year").agg(F.sum("k").alias("n"), F.collect_list("k").alias("ks"))
    scored = per_year.select("year", _gini_simpson("n", "ks").alias("value"))
    out = _year_grid(p, as_of, years).join(scored, "year", "left")
    return out.select("year", F.coalesce("value", F.lit(0).cast("long")).alias("value"))


def mortality_rate_trend(p: DataFrame, as_of=None, years: int = 10) -> DataFrame:
    """Deaths per 100 exposed in each year; those dying in the year are exposed.

    A death counts in its year even when the record is not exposed then
    (a death dated before the birth), so each row visits its exposure
    years plus its death year.
    """
    first, last = _trend_years(as_of, years)
    dy = F.year("death_date")
    death_year = F.when(dy.between(first, last), F.array(dy)).otherwise(F.array().cast("array<int>"))
    visit = F.array_distinct(F.concat(_cohort_years(as_of, years, True), death_year))
    rows = p.select("birth_date", "death_date", F.explode(visit).alias("year"))
    exposed = (F.year("birth_date") <= F.col("year")) & (dy.isNull() | (dy >= F.col("year")))
    agg = rows.groupBy("year").agg(
        F.count_if(exposed).alias("exposed"),
        F.count_if(dy == F.col("year")).alias("died"),
    )
    out = _year_grid(p, as_of, years).join(agg, "year", "left")
    ratio = F.coalesce(F.col("died"), F.lit(0)).cast("double") / F.greatest(
        F.coalesce(F.col("exposed"), F.lit(0)), F.lit(1)
    ).cast("double")
    return out.select("year", C.round_half_up(ratio * 100.0, 2).alias("value"))
