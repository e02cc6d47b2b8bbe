"""The category taxonomy: roots and children by name, display paths and colors, and edits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.text import squeeze_spaces
from ledgerflow.operators.common import small_side
from ledgerflow.operators.edits import max_id, next_ids

DEFAULT_COLOR = "#6366f1"


def _has_parent(col: str = "parent_category"):
    return F.col(col).isNotNull() & (F.col(col) != "")


def category_hierarchy(categories: DataFrame) -> DataFrame:
    """Each root with its direct children, ordered by name then id; ``[]`` if none."""
    roots = categories.where(F.col("parent_category").isNull())
    children = (
        categories.where(_has_parent())
        .groupBy(F.col("parent_category").alias("_parent"))
        .agg(F.sort_array(F.collect_list(F.struct("name", "id", "color"))).alias("_kids"))
    )
    j = roots.join(children, roots["name"] == children["_parent"], "left")
    kids = F.transform(
        F.coalesce(F.col("_kids"), F.array().cast(children.schema["_kids"].dataType)),
        lambda k: F.struct(k["id"].alias("id"), k["name"].alias("name"), k["color"].alias("color")),
    )
    return j.select(F.col("id").alias("root_id"), "name", "color", kids.alias("children"))


def parents_by_name(categories: DataFrame) -> DataFrame:
    """``(name, parent)`` of each distinct category name; of several rows that with the smallest id counts."""
    return categories.groupBy("name").agg(F.min_by("parent_category", "id").alias("parent"))


def with_category_path(df: DataFrame, categories: DataFrame, category_col: str = "category") -> DataFrame:
    """Attach ``category_path``: ``Parent > Child``, the name itself, or ``Uncategorized``.

    The tree row with exactly the name (smallest id if several) gives the parent;
    a name not in the tree stays as it is.
    """
    first = parents_by_name(categories).toDF("_name", "_parent")
    j = df.join(small_side(first), df[category_col] == F.col("_name"), "left")
    cat = F.col(category_col)
    path = (
        F.when(cat.isNull() | (cat == ""), F.lit("Uncategorized"))
        .when(_has_parent("_parent"), F.concat(F.col("_parent"), F.lit(" > "), cat))
        .otherwise(cat)
    )
    return j.withColumn("category_path", path).drop("_name", "_parent")


def inherit_colors(categories: DataFrame) -> DataFrame:
    """The color each category is shown in: children of a root take the root's color."""
    roots = categories.where(F.col("parent_category").isNull()).groupBy(F.col("name").alias("_root")).agg(
        F.max_by("color", "id").alias("_root_color"), F.lit(True).alias("_is_root")
    )
    j = categories.join(small_side(roots), (F.col("parent_category") == F.col("_root")) & _has_parent(), "left")
    display = F.when(F.col("_is_root").isNotNull(), F.col("_root_color")).otherwise(F.col("color"))
    return j.select("id", "name", "color", display.alias("display_color"))


def seed_categories(categories: DataFrame, seed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Insert taxonomy entries whose exact name is not yet a category.

    ``seed`` holds ``seq, name, parent_category, color``. Returns the per-entry
    status (``added`` with its new id, or ``skipped``) and the grown table.
    """
    names = categories.select(F.col("name").alias("_existing")).distinct()
    marked = seed.join(names, seed["name"] == names["_existing"], "left")
    added = next_ids(marked.where(F.col("_existing").isNull()).drop("_existing"), [F.col("seq")], max_id(categories))
    status = (
        marked.join(added.select("seq", "id"), "seq", "left")
        .select("name", F.when(F.col("id").isNull(), F.lit("skipped")).otherwise(F.lit("added")).alias("status"), "id")
    )
    new_rows = added.select("id", "name", "parent_category", "color", F.lit(None).cast("timestamp_ntz").alias("created_at"))
    return status, categories.unionByName(new_rows)


def rename_categories(categories: DataFrame, overrides: DataFrame, renames: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rename categories (``id, new_name``), carrying each rename to children and override labels.

    Base ledger labels and rules keep the old names.
    """
    old_new = categories.join(renames, "id").select(F.col("name").alias("_old"), F.col("new_name").alias("_new"))
    mapping = small_side(old_new.groupBy("_old").agg(F.max("_new").alias("_new")))
    by_id = categories.join(F.broadcast(renames.select("id", "new_name")), "id", "left")
    by_parent = by_id.join(mapping, F.col("parent_category") == F.col("_old"), "left")
    new_categories = by_parent.select(
        "id",
        F.coalesce(F.col("new_name"), F.col("name")).alias("name"),
        F.coalesce(F.col("_new"), F.col("parent_category")).alias("parent_category"),
        "color",
        "created_at",
    )
    ov = overrides.join(mapping, F.col("category") == F.col("_old"), "left")
    new_overrides = ov.select(
        "id", F.coalesce(F.col("_new"), F.col("category")).alias("category"),
        *[c for c in overrides.columns if c not in ("id", "category")],
    ).select(*overrides.columns)
    return new_categories, new_overrides


def messy_name_renames(categories: DataFrame) -> DataFrame:
    """Renames that tidy names with leading, trailing or repeated white space."""
    clean = squeeze_spaces(F.col("name"))
    return categories.where(clean != F.col("name")).select("id", clean.alias("new_name"))


def edit_categories(categories: DataFrame, changes: DataFrame) -> DataFrame:
    """Give categories a new parent and color.

    ``changes`` holds ``id, parent_category, color``, at most one row for each category; a null
    parent makes it a root. Names stay, so children and labels need no change. The result has
    ``changed``, true if a stored value differs from the new one.
    """
    new = changes.select("id", F.struct("parent_category", "color").alias("_new"))
    joined = categories.join(new, "id", "left")
    old = F.struct("parent_category", "color")
    after = F.when(F.col("_new").isNotNull(), F.col("_new")).otherwise(old)
    return joined.withColumn("_after", after).select(
        "id", "name", "_after.parent_category", "_after.color", "created_at", (~old.eqNullSafe(F.col("_after"))).alias("changed"))


def two_level_changes(categories: DataFrame) -> DataFrame:
    """Changes that bring the taxonomy to two levels with usable colors.

    A category whose parent has a parent itself moves up one level; one whose parent isn't a
    category becomes a root. A color that isn't ``#`` and six hex digits becomes the default one.
    All are judged by the stored rows, so a chain of four levels takes two runs.
    """
    parents = small_side(parents_by_name(categories).toDF("_name", "_grand"))
    joined = categories.join(parents, F.col("parent_category") == F.col("_name"), "left")
    parent = F.when(_has_parent() & F.col("_name").isNotNull(), F.when(_has_parent("_grand"), F.col("_grand")).otherwise(F.col("parent_category")))
    color = F.when(F.col("color").rlike(r"\A#[0-9A-Fa-f]{6}\z"), F.col("color")).otherwise(F.lit(DEFAULT_COLOR))
    return joined.select("id", parent.alias("parent_category"), color.alias("color"))


def delete_categories(categories: DataFrame, overrides: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Delete categories by id; overrides using a deleted name lose their label.

    Such overrides get a null category and ``is_categorized`` false; children of a
    deleted category keep their parent text.
    """
    gone = categories.join(ids.select("id").distinct(), "id", "left_semi")
    names = small_side(gone.select(F.col("name").alias("_gone")).distinct())
    remaining = categories.join(ids.select("id").distinct(), "id", "left_anti")
    ov = overrides.join(names, F.col("category") == F.col("_gone"), "left")
    hit = F.col("_gone").isNotNull()
    new_overrides = ov.select(
        "id",
        F.when(hit, F.lit(None).cast("string")).otherwise(F.col("category")).alias("category"),
        F.when(hit, F.lit(False)).otherwise(F.col("is_categorized")).alias("is_categorized"),
        "category_source", "is_transfer", "transfer_account_id",
    )
    return remaining, new_overrides
