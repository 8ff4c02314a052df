"""Spark engine for analysing and migrating workflow definitions at scale.

Job and pipeline definitions, their staged files, access lists, workspace
listings and export-run events are Spark tables.  The operators in
``bundleforge.operators`` turn them into task rows, artifact plans, path
maps, rewritten YAML documents, outcomes and run states; ``bundleforge.plans``
composes them into the named jobs a data team runs.
"""

__all__ = ["session"]
