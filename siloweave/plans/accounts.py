"""Transform users, organizations and actions to the warehouse schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from siloweave.functions.text import normalize_name
from siloweave.operators.joins import lookup_join, materialize_if_large
from siloweave.plans.activity import select_action_attributes, filter_visible_actions
from siloweave.schema import INSTALLATION_COL

# Maps each column of the consolidated users table to its source column.
USER_COLUMNS = {
    "organization_id": "organization_id",
    "user_id": "id",
    "username": "name",
    "user_role": "role",
    "language": "language_id",
    "creation_date": "creation_date",
    "admin": "is_adminisrator",
    "active": "active",
    "create_rg": "create_research_group",
    "varieties": "varieties",
}

# Input tables for ``build_action_catalog``, in argument order.
CATALOG_TABLES = (
    "users_actions",
    "users_actions_types",
    "users_actions_categories",
    "application_modules",
)


def with_name(
    df: DataFrame,
    lookup: DataFrame,
    id_column: str,
    name_column: str,
    how: str = "left",
) -> DataFrame:
    """Add ``name_column`` by looking up ``id_column`` within each row's installation."""
    names = lookup.selectExpr(
        INSTALLATION_COL, f"id AS {id_column}", f"name AS {name_column}"
    )
    return lookup_join(df, names, [INSTALLATION_COL, id_column], how)


def consolidate_users(users: DataFrame) -> DataFrame:
    """Return all users, including staff, with the warehouse column names."""
    select_exprs = [
        f"`{source}` AS `{target}`" for target, source in USER_COLUMNS.items()
    ]
    return users.selectExpr(*select_exprs, INSTALLATION_COL)


def consolidate_organizations(
    organizations: DataFrame, countries: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join organizations to their country names. By default, drop those without a country."""
    return with_name(organizations, countries, "country_id", "country", how).selectExpr(
        "id AS organization_id", "name AS organization", "country", INSTALLATION_COL
    )


def build_action_catalog(
    actions: DataFrame, types: DataFrame, categories: DataFrame, modules: DataFrame
) -> DataFrame:
    """Return visible actions with their type, category and module names, where available."""
    return named_actions(filter_visible_actions(actions), types, categories, modules)


def named_actions(
    actions: DataFrame, types: DataFrame, categories: DataFrame, modules: DataFrame
) -> DataFrame:
    """Join type, category and module names to actions, placing each name after its ID column."""
    output_cols = ["id", "name", "path", "arguments"]
    for name, lookup in {
        "action_type": types,
        "category": categories,
        "appmod": modules,
    }.items():
        actions = with_name(actions, lookup, f"{name}_id", name)
        output_cols += [f"{name}_id", name]
    return actions.select(*output_cols, INSTALLATION_COL)


def get_action_labels(
    actions: DataFrame, lookup: DataFrame, id_column: str, label_column: str
) -> DataFrame:
    """Return each action's normalized module or type name, if any, keyed by ``ACTION_KEY``.

    Lookup IDs differ between installations, so only the names are comparable across them.
    """
    labeled_actions = with_name(
        actions, lookup.filter("name IS NOT NULL"), id_column, label_column, "inner"
    )
    return materialize_if_large(
        select_action_attributes(
            labeled_actions, normalize_name(label_column).alias(label_column)
        )
    )


def count_per_source(df: DataFrame, sources: DataFrame, count_column: str) -> DataFrame:
    """Add each source's row count in ``df`` (0 if none) to ``sources``, before the installation ID."""
    counts = df.groupBy(INSTALLATION_COL).agg(count("*").alias(count_column))
    joined_df = sources.join(counts, INSTALLATION_COL, "left").fillna(0, count_column)
    return joined_df.select(
        *sources.drop(INSTALLATION_COL).columns, count_column, INSTALLATION_COL
    )
