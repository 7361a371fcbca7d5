"""snapdelta: change detection between dated snapshots of a registry table.

The library turns full, dated copies of a table (such as a weekly company
registry) into feeds of what changed: it picks the two snapshots to compare,
reduces each to one repeatable row per business key, classifies keys as
inserted, updated or deleted, attaches the ids a downstream system already
holds, and writes full or incremental feeds.  Every step is a Spark DataFrame
plan made of built-in expressions, so Catalyst prunes columns, pushes date
filters into the scan and plans each diff as one co-grouping aggregate.
"""

from snapdelta.entities import BRANCH, MESH_AUDIT, MESH_BRANCH, MESH_ROOT, ROOT, Entity

__all__ = ["Entity", "ROOT", "BRANCH", "MESH_ROOT", "MESH_AUDIT", "MESH_BRANCH"]
