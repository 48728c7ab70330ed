"""Reports on how courses depend on and go with each other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab import academic
from cohortlab.functions import fold_semester, term_code
from cohortlab.operators.levels import item_levels
from cohortlab.operators.terms import not_withdrawn
from cohortlab.plans.ingest import current_attempts, current_register
from cohortlab.plans.status import current_status_table
from cohortlab.sources import read_raw, work_root

COURSE, REQUIRED = "cod_disciplina", "cod_requisito"


def _taken(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current attempts at a named course: student, course, folded term, outcome."""
    rows = current_attempts(spark, source_dir).where(F.col(COURSE).isNotNull())
    return rows.select(
        "mat_id", COURSE, term_code("ano", fold_semester("ano", "semestre")).alias("periodo"),
        F.coalesce(F.col("situacao") == academic.APPROVED, F.lit(False)).alias("passed"),
        F.coalesce(F.col("situacao").isin(*academic.FAILED_OUTCOMES), F.lit(False)).alias("failed"),
    )


def all_requirements(pairs: DataFrame) -> DataFrame:
    """Every (course, required course) joined by a chain of one or more ``pairs``.

    Each pass joins the chains found so far with themselves, which doubles their
    length, until no new one turns up.  A course on a cycle requires itself."""
    work_root(pairs.sparkSession)
    chains, known = pairs.distinct().checkpoint(), 0
    while (found := chains.count()) > known:
        known = found
        onward = chains.select(F.col(COURSE).alias(REQUIRED), F.col(REQUIRED).alias("_far"))
        longer = chains.join(onward, REQUIRED).select(COURSE, F.col("_far").alias(REQUIRED))
        chains = chains.union(longer).distinct().checkpoint()
    return chains


def longest_chains(pairs: DataFrame) -> DataFrame:
    """(course, required course, steps) with the most steps from one to the other.
    ``pairs`` must hold no cycle.  Each pass doubles the length of the chains known."""
    work_root(pairs.sparkSession)
    chains, known = pairs.distinct().withColumn("steps", F.lit(1)).checkpoint(), None
    while (found := chains.agg(F.count(F.lit(1)), F.sum("steps")).first()) != known:
        known = found
        onward = chains.select(F.col(COURSE).alias(REQUIRED), F.col(REQUIRED).alias("_far"), F.col("steps").alias("_more"))
        longer = chains.join(onward, REQUIRED).select(COURSE, F.col("_far").alias(REQUIRED), F.col("steps") + F.col("_more"))
        chains = chains.union(longer).groupBy(COURSE, REQUIRED).agg(F.max("steps").alias("steps")).checkpoint()
    return chains


def prerequisite_levels(spark: SparkSession, source_dir: str) -> DataFrame:
    """The earliest term in which each course can be taken.

    Courses that require each other can only be taken together: they count as one,
    named by the first of their codes."""
    pairs = read_raw(spark, source_dir, "course_prerequisites").distinct()
    catalog = read_raw(spark, source_dir, "course_catalog").select(COURSE).distinct().withColumn("no_catalogo", F.lit(True))
    chains = all_requirements(pairs)
    back = chains.select(F.col(REQUIRED).alias(COURSE), F.col(COURSE).alias(REQUIRED))
    cycles = chains.join(back, [COURSE, REQUIRED], "left_semi").groupBy(COURSE).agg(F.min(REQUIRED).alias("cycle"))
    codes = catalog.select(COURSE).union(pairs.select(COURSE)).union(pairs.select(REQUIRED)).distinct()
    courses = codes.join(cycles, COURSE, "left").select(
        COURSE, F.coalesce("cycle", COURSE).alias("unit"), F.col("cycle").isNotNull().alias("em_ciclo")
    )
    unit = courses.select(COURSE, "unit")
    outside = pairs.join(unit, COURSE).join(unit.toDF(REQUIRED, "needs"), REQUIRED).where("unit <> needs")
    levels = longest_chains(outside.select(F.col("unit").alias(COURSE), F.col("needs").alias(REQUIRED)))
    levels = levels.groupBy(F.col(COURSE).alias("unit")).agg((F.max("steps") + 1).alias("periodo_minimo"))
    return courses.join(levels, "unit", "left").join(catalog, COURSE, "left").select(
        COURSE, F.coalesce("periodo_minimo", F.lit(1)).alias("periodo_minimo"), "em_ciclo", F.coalesce("no_catalogo", F.lit(False)).alias("no_catalogo")
    )


def course_blocking_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per required course: the courses that depend on it, the students who tried and
    never passed it, and the dependent courses these students still have to pass.

    Students and dependent courses are not paired.  The courses a student has passed
    although a requirement is open are subtracted from all that depend on it.  A
    student's lists of courses are bounded by the courses on offer."""
    pairs = read_raw(spark, source_dir, "course_prerequisites").distinct()
    other = F.col(COURSE) != F.col(REQUIRED)
    chains = all_requirements(pairs).where(other)
    direct = pairs.groupBy(REQUIRED).agg(F.count_if(other).alias("n_diretas"))
    dependent = chains.groupBy(REQUIRED).agg(F.count(F.lit(1)).alias("n_dependentes"))

    students = _taken(spark, source_dir).groupBy("mat_id").agg(
        F.collect_set(F.when(F.col("passed"), F.col(COURSE))).alias("passed"), F.collect_set(COURSE).alias("tried")
    )
    after = direct.select(REQUIRED).join(chains.groupBy(REQUIRED).agg(F.collect_list(COURSE).alias("after")), REQUIRED, "left")
    still = students.select("passed", F.explode(F.array_except("tried", "passed")).alias(REQUIRED))
    # One row per required course: sent to the students, whose lists then stay where they are.
    still = still.join(F.broadcast(after), REQUIRED)
    done = F.when(F.col("after").isNotNull(), F.size(F.array_intersect("passed", "after"))).otherwise(0)
    pending = still.groupBy(REQUIRED).agg(F.count(F.lit(1)).alias("n_alunos_pendentes"), F.sum(done).alias("done"))
    out = direct.join(dependent, REQUIRED, "left").join(pending, REQUIRED, "left").na.fill(0)
    return out.select(
        REQUIRED, "n_diretas", "n_dependentes", "n_alunos_pendentes",
        (F.col("n_alunos_pendentes") * F.col("n_dependentes") - F.col("done")).alias("n_bloqueios"),
    )


def next_term_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per course on offer, the active students who may take it next term, those of them
    who tried it before, and those who lack one requirement.

    Students meet only courses that they tried or passed a requirement of.  All others
    are counted as the active students who remain."""
    current = current_status_table(spark, source_dir).where(F.col("situacao_atual") == academic.ACTIVE_STATUS).select("mat_id")
    active = current_register(spark, source_dir).select("mat_id").join(current, "mat_id", "left_semi")
    tried = _taken(spark, source_dir).groupBy("mat_id", COURSE).agg(F.max("passed").alias("passed")).join(active, "mat_id", "left_semi")
    n_active = active.count()
    pairs = read_raw(spark, source_dir, "course_prerequisites").distinct()
    needs = pairs.groupBy(COURSE).agg(F.count(F.lit(1)).alias("needs"))

    # A student's own tries at a course come with the requirements met, so both are grouped once.
    links = pairs.select(F.col(REQUIRED).alias(COURSE), F.col(COURSE).alias("next"), F.lit(False).alias("own")).union(
        needs.select(COURSE, COURSE, F.lit(True))
    )
    met = tried.join(links, COURSE).where("own or passed").groupBy("mat_id", F.col("next").alias(COURSE)).agg(
        F.count_if(~F.col("own")).alias("met"), F.max(F.when(F.col("own"), F.col("passed"))).alias("passed")
    ).where("met > 0").join(needs, COURSE)
    ready, again = F.col("met") == F.col("needs"), F.col("passed").isNotNull()
    started = met.where("passed is null or not passed").groupBy(COURSE).agg(
        F.count_if(ready).alias("ready"), F.count_if(ready & again).alias("ready_again"),
        F.count_if(F.col("met") == F.col("needs") - 1).alias("near"),
    )
    open_to = tried.groupBy(COURSE).agg(F.count_if("passed").alias("done"), F.count_if(~F.col("passed")).alias("again"))
    offered = read_raw(spark, source_dir, "course_catalog").where("ativa").select(COURSE)
    out = offered.join(needs, COURSE, "left").join(started, COURSE, "left").join(open_to, COURSE, "left").na.fill(0)
    free, left = F.col("needs") == 0, F.lit(n_active) - F.col("done")
    return out.select(
        COURSE, F.when(free, left).otherwise(F.col("ready")).alias("n_aptos"),
        F.when(free, F.col("again")).otherwise(F.col("ready_again")).alias("n_repetentes"),
        F.when(free, 0).when(F.col("needs") == 1, left - F.col("ready")).otherwise(F.col("near")).alias("n_falta_um"),
    )


def course_pair_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every two courses taken in the same term, how often students failed one or
    both, and how much more often both than by chance (``associacao``).

    The list of a student's courses in one term is bounded by the courses on offer."""
    enrolled = _taken(spark, source_dir).groupBy("mat_id", "periodo", COURSE).agg(
        (F.max("failed") & ~F.max("passed")).alias("failed")
    )
    terms = enrolled.groupBy("mat_id", "periodo").agg(F.sort_array(F.collect_list(F.struct(COURSE, "failed"))).alias("all"))
    first = terms.where(F.size("all") > 1).select("all", F.posexplode("all").alias("at", "a"))
    pairs = first.select("a", F.explode(F.slice("all", F.col("at") + 2, F.size("all"))).alias("b"))
    out = pairs.groupBy(F.col(f"a.{COURSE}").alias("disciplina_a"), F.col(f"b.{COURSE}").alias("disciplina_b")).agg(
        F.count(F.lit(1)).alias("n_juntas"),
        F.count_if("a.failed").alias("n_reprovou_a"),
        F.count_if("b.failed").alias("n_reprovou_b"),
        F.count_if(F.col("a.failed") & F.col("b.failed")).alias("n_reprovou_ambas"),
    )
    by_chance = F.col("n_reprovou_a").cast("double") * F.col("n_reprovou_b")
    return out.withColumn("associacao", F.try_divide(F.col("n_reprovou_ambas").cast("double") * F.col("n_juntas"), by_chance))


def course_sequence_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per course and prerequisite, the pass rate of attempts made after passing the
    prerequisite in an earlier term, and of those made without."""
    pairs = read_raw(spark, source_dir, "course_prerequisites").distinct()
    # One row per student, course and term, so repeated attempts are joined once.
    terms = _taken(spark, source_dir).groupBy("mat_id", COURSE, "periodo").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("passed").alias("passed"), F.count_if("failed").alias("failed")
    )
    since = terms.where("passed > 0").groupBy("mat_id", F.col(COURSE).alias(REQUIRED)).agg(F.min("periodo").alias("since"))
    rows = terms.join(pairs, COURSE).join(since, ["mat_id", REQUIRED], "left")
    ready = F.coalesce(F.col("since") < F.col("periodo"), F.lit(False))
    out = rows.groupBy(COURSE, REQUIRED, ready.alias("requisito_aprovado")).agg(
        F.sum("n").alias("n_tentativas"), F.sum("passed").alias("n_aprovados"), F.sum("failed").alias("n_reprovados")
    )
    decided = F.col("n_aprovados") + F.col("n_reprovados")
    return out.withColumn("taxa_aprovacao", F.try_divide(F.col("n_aprovados").cast("double"), decided))


def frequent_paths(steps: DataFrame, person: str, item: str, at: str, share: float, people: int) -> DataFrame:
    """(path, n): every sequence of two or more items that at least ``share`` of
    ``people`` took at strictly increasing times, and how many did.

    ``steps`` has one row per person and item.  A person's steps are gathered once, into a
    list bounded by the items on offer, and every path a person followed keeps the part of
    the list that comes after it.  Paths grow by one item of that part at a time, so rows
    stay where they are; rare paths are never extended."""
    spark = steps.sparkSession
    work_root(spark)
    enough = F.col("n") / F.lit(people) >= share
    # Each common item or path needs its share of all people, so more people do not bring
    # more of them: they are sent to the rows.
    common = steps.groupBy(item).agg(F.count(F.lit(1)).alias("n")).where(enough)
    steps = steps.dropna(subset=[person, at]).join(F.broadcast(common.select(item)), item, "left_semi")
    ordered = F.sort_array(F.collect_list(F.struct(F.col(at).alias("at"), F.col(item).alias("item"))))
    # Short lists can grow into many paths, so they are not put into fewer partitions.
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lists = steps.repartition(n, person).groupBy(person).agg(ordered.alias("later")).checkpoint()

    def longer(followed: DataFrame) -> DataFrame:
        tried = followed.select("*", F.posexplode("later").alias("pos", "step")).where("last is null or step.at > last")
        rest = F.slice("later", F.col("pos") + 2, F.size("later"))
        return tried.select(F.concat("path", F.array("step.item")).alias("path"), F.col("step.at").alias("last"), rest.alias("later"))

    nothing = {"path": F.slice(F.col("later.item"), 1, 0), "last": F.lit(None).cast(steps.schema[at].dataType)}
    followed, found = longer(lists.select("later").withColumns(nothing)), []
    while True:
        tried = longer(followed)
        paths = tried.groupBy("path").agg(F.count(F.lit(1)).alias("n")).where(enough).checkpoint()
        found.append(paths)
        if paths.isEmpty():
            return reduce(DataFrame.union, found)
        followed = tried.where(F.size("later") > 0).join(F.broadcast(paths.select("path")), "path", "left_semi").checkpoint()


def frequent_course_paths(spark: SparkSession, source_dir: str, share: float = 0.02) -> DataFrame:
    """The sequences of courses that at least ``share`` of all students passed one after
    the other, in different terms; a course counts from the first term it was passed in."""
    work_root(spark)
    passed = _taken(spark, source_dir).where("passed").groupBy("mat_id", COURSE).agg(F.min("periodo").alias("periodo")).checkpoint()
    people = passed.agg(F.count_distinct("mat_id")).first()[0]
    paths = frequent_paths(passed, "mat_id", COURSE, "periodo", share, people)
    return paths.select(F.col("path").alias("caminho"), F.col("n").alias("n_alunos"), (F.col("n") * 100 / F.lit(people)).alias("pct"))


def course_difficulty(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per course, the mean grade and the mean it would have with students of average
    strength; the lower that is, the harder the course."""
    graded = F.col(COURSE).isNotNull() & (F.abs("media_final") < float("inf"))
    rows = current_attempts(spark, source_dir).where(graded & not_withdrawn("situacao", academic.WITHDRAWN_OUTCOMES))
    rows = rows.select("mat_id", COURSE, "media_final")
    found = rows.groupBy(COURSE).agg(
        F.count(F.lit(1)).alias("n_tentativas"), F.count_distinct("mat_id").alias("n_alunos"), F.avg("media_final").alias("media")
    )
    levels = item_levels(rows, COURSE, "mat_id", "media_final").withColumnRenamed("level", "media_ajustada")
    return found.join(F.broadcast(levels), COURSE)
