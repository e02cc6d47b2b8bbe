"""Category taxonomy jobs: hierarchy, display paths and colors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import categories as C
from ledgerflow.operators.overlay import effective_ledger as overlay
from ledgerflow.plans.sql import EFFECTIVE_LEDGER_CTE
from ledgerflow.sources.sinks import materialize, new_run_dir
from ledgerflow.sources.tables import Tables


def category_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """Root categories with their direct children."""
    return C.category_hierarchy(Tables(spark, root).category_tree)


CATEGORY_HIERARCHY_SQL = """SELECT r.id AS root_id, r.name, r.color,
       coalesce((SELECT list({'id': c.id, 'name': c.name, 'color': c.color} ORDER BY c.name, c.id)
                 FROM category_tree c WHERE c.parent_category = r.name AND c.parent_category <> ''), []) AS children
FROM category_tree r WHERE r.parent_category IS NULL"""


def with_category_path(spark: SparkSession, root: str) -> DataFrame:
    """Every transaction with its category's display path."""
    t = Tables(spark, root)
    eff = overlay(t.ledger, t.ledger_overrides).select("id", "category")
    return C.with_category_path(eff, t.category_tree).select("id", "category", "category_path")


WITH_CATEGORY_PATH_SQL = f"""WITH {EFFECTIVE_LEDGER_CTE},
p AS (SELECT name, arg_min(parent_category, id) AS parent FROM category_tree GROUP BY name)
SELECT e.id, e.category,
       CASE WHEN e.category IS NULL OR e.category = '' THEN 'Uncategorized'
            WHEN p.parent IS NOT NULL AND p.parent <> '' THEN p.parent || ' > ' || e.category
            ELSE e.category END AS category_path
FROM eff e LEFT JOIN p ON p.name = e.category"""


def inherit_colors(spark: SparkSession, root: str) -> DataFrame:
    """Every category with the color it is shown in."""
    return C.inherit_colors(Tables(spark, root).category_tree)


INHERIT_COLORS_SQL = """WITH r AS (SELECT name, arg_max(color, id) AS color FROM category_tree
                                   WHERE parent_category IS NULL GROUP BY name)
SELECT c.id, c.name, c.color,
       CASE WHEN c.parent_category IS NOT NULL AND c.parent_category <> '' AND r.name IS NOT NULL
            THEN r.color ELSE c.color END AS display_color
FROM category_tree c LEFT JOIN r ON r.name = c.parent_category"""


def edit_categories(spark: SparkSession, root: str) -> DataFrame:
    """Write the category table anew with two levels and usable colors, and tell which categories changed."""
    tree = Tables(spark, root).category_tree
    edited = C.edit_categories(tree, C.two_level_changes(tree))
    return materialize(edited, f"{new_run_dir(spark, 'edit_categories')}/categories").drop("created_at")


EDIT_CATEGORIES_SQL = """WITH p AS (SELECT name, arg_min_null(parent_category, id) AS grand FROM category_tree GROUP BY name),
n AS (SELECT c.id, c.name, c.parent_category AS old_parent, c.color AS old_color,
             CASE WHEN c.parent_category = '' OR p.name IS NULL THEN NULL WHEN p.grand <> '' THEN p.grand ELSE c.parent_category END AS parent_category,
             CASE WHEN regexp_full_match(c.color, '#[0-9A-Fa-f]{6}') THEN c.color ELSE '#6366f1' END AS color
      FROM category_tree c LEFT JOIN p ON p.name = c.parent_category)
SELECT id, name, parent_category, color,
       parent_category IS DISTINCT FROM old_parent OR color IS DISTINCT FROM old_color AS changed FROM n"""
