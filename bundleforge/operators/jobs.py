"""Job definitions as rows: tasks, task libraries, environment pseudo-tasks.

Every operator here is a projection of one job row (``posexplode`` of its
nested arrays, higher-order filters and transforms), so none shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bundleforge.functions.text import has_text

TASK_TYPES = ("notebook_task", "spark_python_task", "python_wheel_task", "sql_task")

PLAN_ROW = "array<struct<task_key:string,category:string,path:string>>"


def task_type(t: Column) -> Column:
    """The first present of the four task kinds, else NULL."""
    out = None
    for name in TASK_TYPES:
        cond = t[name].isNotNull()
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def kept_whl(lib: Column) -> Column:
    """A task library typed 'whl': whl set, non-empty and not blank."""
    return lib["whl"].isNotNull() & (lib["whl"] != "") & has_text(lib["whl"])


def kept_dependency(dep: Column) -> Column:
    """An environment dependency that is a file: non-blank, and starting with
    '/' or ending with '.whl'."""
    return has_text(dep) & (dep.startswith("/") | dep.endswith(".whl"))


def flatten_tasks(job_defs: DataFrame) -> DataFrame:
    """One row per task; only the chosen type's fields are filled."""
    t = F.col("t")
    tt = F.col("task_type")
    rows = (job_defs.select("workspace_id", F.col("job_id").cast("string").alias("asset_id"),
                            F.posexplode("settings.tasks").alias("task_pos", "t"))
            .withColumn("task_type", task_type(t)))
    return rows.select(
        "workspace_id", "asset_id", F.col("task_pos").cast("int"), t["task_key"].alias("task_key"), "task_type",
        F.when(tt == "notebook_task", t["notebook_task"]["notebook_path"]).alias("notebook_path"),
        F.when(tt == "notebook_task", t["notebook_task"]["source"]).alias("notebook_source"),
        F.when(tt == "spark_python_task", t["spark_python_task"]["python_file"]).alias("python_file"),
        F.when(tt == "sql_task", t["sql_task"]["file"]["path"]).alias("sql_file"),
        F.when(tt == "python_wheel_task", t["python_wheel_task"]["package_name"]).alias("wheel_package"),
        F.when(tt == "python_wheel_task", t["python_wheel_task"]["entry_point"]).alias("wheel_entry_point"),
        t["environment_key"].alias("environment_key"),
    )


def task_libraries(job_defs: DataFrame) -> DataFrame:
    """Wheel and jar libraries of each task.  A non-empty whl decides the
    type even when blank (then the library is dropped); jar is only looked
    at when whl is absent or empty; other kinds are dropped."""
    rows = job_defs.select("workspace_id", F.col("job_id").cast("string").alias("asset_id"),
                           F.posexplode("settings.tasks").alias("task_pos", "t"))
    libs = rows.select("workspace_id", "asset_id", "task_pos", F.col("t.task_key").alias("task_key"),
                       F.posexplode("t.libraries").alias("lib_pos", "l"))
    whl, jar = F.col("l.whl"), F.col("l.jar")
    whl_set = whl.isNotNull() & (whl != "")
    jar_set = jar.isNotNull() & (jar != "")
    typ = (F.when(whl_set, F.when(has_text(whl), F.lit("whl")))
           .when(jar_set, F.when(has_text(jar), F.lit("jar"))))
    path = F.when(whl_set, whl).otherwise(jar)
    return (libs.select("workspace_id", "asset_id", F.col("task_pos").cast("int"), "task_key",
                        F.col("lib_pos").cast("int"), typ.alias("type"), path.alias("path"))
            .filter(F.col("type").isNotNull()))


def flatten_environments(job_defs: DataFrame) -> DataFrame:
    """One row per file dependency of each environment, as a pseudo-task."""
    envs = job_defs.select("workspace_id", F.col("job_id").cast("string").alias("asset_id"),
                           F.posexplode("settings.environments").alias("env_pos", "e"))
    deps = envs.select("workspace_id", "asset_id", "env_pos", F.col("e.environment_key").alias("environment_key"),
                       F.posexplode("e.spec.dependencies").alias("dep_pos", "d"))
    return (deps.filter(kept_dependency(F.col("d")))
            .select("workspace_id", "asset_id", F.col("env_pos").cast("int"),
                    F.concat(F.lit("environment_"), F.col("environment_key")).alias("task_key"),
                    F.lit("job_environment").alias("task_type"), "environment_key",
                    F.col("dep_pos").cast("int"), F.lit("whl").alias("type"), F.col("d").alias("path")))


def distinct_notebook_tasks(tasks: DataFrame) -> DataFrame:
    """Distinct task rows (positions ignored) that have a notebook path,
    each with the lowest position among its copies."""
    cols = [c for c in tasks.columns if c != "task_pos"]
    return (tasks.filter(F.col("notebook_path").isNotNull())
            .groupBy(*cols).agg(F.min("task_pos").alias("first_pos"))
            .select("workspace_id", "asset_id", "task_key", "notebook_path", "notebook_source",
                    F.col("first_pos").cast("int")))


def has_task_rows(settings: Column) -> Column:
    """True when a job yields at least one task or environment pseudo-task."""
    tasks = F.coalesce(F.size(settings["tasks"]), F.lit(-1)) > 0
    env = F.exists(F.coalesce(settings["environments"], F.array().cast(
        "array<struct<environment_key:string,spec:struct<dependencies:array<string>>>>")),
        lambda e: F.exists(F.coalesce(e["spec"]["dependencies"], F.array().cast("array<string>")),
                           kept_dependency))
    return tasks | env


def _empty(c: Column) -> Column:
    return F.coalesce(c, F.array().cast(PLAN_ROW))


def wheel_plan(settings: Column) -> Column:
    """Ordered wheel rows of one job: wheels of wheel tasks, then environment
    file dependencies, then wheels of every other task (NULL type too)."""
    def libs(t, category):
        return F.transform(F.filter(t["libraries"], kept_whl),
                           lambda lib: F.struct(t["task_key"].alias("task_key"), F.lit(category).alias("category"),
                                                lib["whl"].alias("path")))

    def is_wheel(t):
        return task_type(t).eqNullSafe("python_wheel_task")

    wheel_tasks = F.flatten(F.transform(F.filter(settings["tasks"], is_wheel),
                                        lambda t: _empty(libs(t, "python_wheel_task"))))
    env = F.flatten(F.transform(settings["environments"], lambda e: _empty(F.transform(
        F.filter(e["spec"]["dependencies"], kept_dependency),
        lambda d: F.struct(F.concat(F.lit("environment_"), e["environment_key"]).alias("task_key"),
                           F.lit("job_environment").alias("category"), d.alias("path"))))))
    others = F.flatten(F.transform(F.filter(settings["tasks"], lambda t: ~is_wheel(t)),
                                   lambda t: _empty(libs(t, "task_library"))))
    return F.concat(_empty(wheel_tasks), _empty(env), _empty(others))


def code_plan(settings: Column) -> Column:
    """Ordered code rows of one job: every Python-file task, then every
    SQL-file task, each with a non-blank path."""
    py = F.transform(
        F.filter(settings["tasks"], lambda t: task_type(t).eqNullSafe("spark_python_task")
                 & F.coalesce(has_text(t["spark_python_task"]["python_file"]), F.lit(False))),
        lambda t: F.struct(t["task_key"].alias("task_key"), F.lit("spark_python_task").alias("category"),
                           t["spark_python_task"]["python_file"].alias("path")))
    sql = F.transform(
        F.filter(settings["tasks"], lambda t: task_type(t).eqNullSafe("sql_task")
                 & F.coalesce(has_text(t["sql_task"]["file"]["path"]), F.lit(False))),
        lambda t: F.struct(t["task_key"].alias("task_key"), F.lit("sql_task").alias("category"),
                           t["sql_task"]["file"]["path"].alias("path")))
    return F.concat(_empty(py), _empty(sql))


def referenced_paths(job_defs: DataFrame) -> DataFrame:
    """Every non-NULL path a job names: notebooks, Python and SQL files,
    library wheels and jars, and environment dependencies."""
    tasks = job_defs.select("workspace_id", F.col("job_id").cast("string").alias("asset_id"),
                            F.explode("settings.tasks").alias("t"))
    task_paths = tasks.select("workspace_id", "asset_id", F.explode(F.array(
        F.col("t.notebook_task.notebook_path"), F.col("t.spark_python_task.python_file"),
        F.col("t.sql_task.file.path"))).alias("path"))
    libs = tasks.select("workspace_id", "asset_id", F.explode("t.libraries").alias("l"))
    lib_paths = libs.select("workspace_id", "asset_id", F.explode(F.array(F.col("l.whl"), F.col("l.jar"))).alias("path"))
    envs = job_defs.select("workspace_id", F.col("job_id").cast("string").alias("asset_id"),
                           F.explode("settings.environments").alias("e"))
    env_paths = envs.select("workspace_id", "asset_id", F.explode("e.spec.dependencies").alias("path"))
    return (task_paths.unionByName(lib_paths).unionByName(env_paths)
            .filter(F.col("path").isNotNull()))
