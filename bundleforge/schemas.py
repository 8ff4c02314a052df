"""Explicit schemas of the input tables and of the node table.

Inputs are read with these schemas, never inferred, so that a dump missing a
nested field still loads and every operator sees the same types.
"""

MANIFEST_FILES = "manifest_path string, workspace_id string, text string"

JOB_DEFS = """
job_id bigint, workspace_id string, created_time bigint, creator_user_name string,
settings struct<
  name: string, description: string, job_type: string, timeout_seconds: int,
  performance_target: string, tags: map<string,string>,
  schedule: struct<quartz_cron_expression: string, pause_status: string>,
  tasks: array<struct<
    task_key: string, environment_key: string, job_cluster_key: string,
    notebook_task: struct<notebook_path: string, source: string>,
    spark_python_task: struct<python_file: string, parameters: array<string>>,
    python_wheel_task: struct<package_name: string, entry_point: string>,
    sql_task: struct<file: struct<path: string>>,
    condition_task: struct<op: string, left: string, right: string>,
    libraries: array<struct<whl: string, jar: string, pypi: struct<package: string>,
                            maven: struct<coordinates: string>>>>>,
  environments: array<struct<environment_key: string, spec: struct<dependencies: array<string>>>>,
  job_clusters: array<struct<job_cluster_key: string,
    new_cluster: struct<num_workers: int, spark_conf: map<string,string>>>>>
"""

PIPELINE_DEFS = """
pipeline_id string, workspace_id string, name string, creator_user_name string, state string,
cluster_id string,
spec struct<
  name: string, root_path: string, configuration: map<string,string>,
  libraries: array<struct<
    notebook: struct<path: string>, file: struct<path: string>,
    glob: struct<include: string, include_list: array<string>>, jar: string, whl: string>>,
  environment: struct<dependencies: array<string>>>
"""

ASSET_ACLS = """
workspace_id string, asset_type string, asset_id string,
access_control_list array<struct<user_name: string, group_name: string,
  service_principal_name: string, all_permissions: array<struct<permission_level: string>>>>
"""

WORKSPACE_OBJECTS = "object_id bigint, workspace_id string, path string, object_type string, language string"

WORKSPACE_FILES = "workspace_id string, path string, content binary"

STAGED_FILES = "workspace_id string, asset_type string, asset_id string, path string, text string"

RUN_EVENTS = """
run_id string, workspace_id string, ts timestamp, seq bigint, op string, status string,
lifecycle_state string, result_state string, state_message string, start_time double,
saved_at string, config_path string, extra map<string,string>,
workflows array<struct<job_name: string, job_id: bigint, is_active: boolean>>,
pipelines array<struct<pipeline_name: string, pipeline_id: string, is_active: boolean>>
"""

REWRITE_RULES = "rule_set string, rule_pos int, search string, replacement string, target_key string"

SEARCH_TERMS = "term_id bigint, term string"

WORKSPACES = "workspace_id string, workspace_name string, cloud_region string"

TABLE_SCHEMAS = {
    "manifest_files": MANIFEST_FILES,
    "job_defs": JOB_DEFS,
    "pipeline_defs": PIPELINE_DEFS,
    "asset_acls": ASSET_ACLS,
    "workspace_objects": WORKSPACE_OBJECTS,
    "workspace_files": WORKSPACE_FILES,
    "staged_files": STAGED_FILES,
    "run_events": RUN_EVENTS,
    "rewrite_rules": REWRITE_RULES,
    "search_terms": SEARCH_TERMS,
    "workspaces": WORKSPACES,
}

# One row per YAML node: sibling index and map key at each depth from the root
# ("[]" for a list step), the node kind and the scalar's text.
NODE_COLUMNS = "pos array<int>, keys array<string>, kind string, value string"

DOCUMENT_KEY = ["workspace_id", "asset_type", "asset_id", "path"]
