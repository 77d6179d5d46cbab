"""Source table schemas and the composite keys that identify rows across installations.

IDs are unique only within an installation, so every key starts with ``installation_id``.
"""

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INSTALLATION_COL = "installation_id"
ROW_KEY = [INSTALLATION_COL, "id"]
USER_KEY = [INSTALLATION_COL, "user_id"]
ACTION_KEY = [INSTALLATION_COL, "action_id"]
ORGANIZATION_KEY = [INSTALLATION_COL, "organization_id"]
GROUP_KEY = [INSTALLATION_COL, "research_group_id"]

# Reserved IDs: the vendor's own organization in every installation, the source of the
# master action catalog, and the source that lists all installations.
STAFF_ORGANIZATION_ID = 15
CATALOG_SOURCE_ID = 0
DIRECTORY_SOURCE_ID = 7

BIGINT = LongType()
INT = IntegerType()
TEXT = StringType()
TIME = TimestampNTZType()


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


ACTIVITY_SCHEMA = columns(
    id=BIGINT, user_id=BIGINT, date=TIME, action_id=BIGINT, installation_id=BIGINT
)
WATERMARK_SCHEMA = columns(installation_id=BIGINT, max_ual=BIGINT)

LOOKUP_TABLES = (
    "application_modules",
    "countries",
    "users_actions_categories",
    "users_actions_types",
)
RECORD_TABLES = ("germplasms", "variables", "field_entities")

# The columns that jobs require from each source table, plus ``installation_id``.
SOURCE_SCHEMAS = {
    "users_actions_log": ACTIVITY_SCHEMA,
    "users": columns(
        id=BIGINT,
        organization_id=BIGINT,
        name=TEXT,
        role=TEXT,
        language_id=BIGINT,
        creation_date=TIME,
        is_adminisrator=INT,
        active=INT,
        create_research_group=INT,
        varieties=INT,
        installation_id=BIGINT,
    ),
    "organizations": columns(
        id=BIGINT, name=TEXT, country_id=BIGINT, installation_id=BIGINT
    ),
    "users_actions": columns(
        id=BIGINT,
        name=TEXT,
        path=TEXT,
        arguments=TEXT,
        action_type_id=BIGINT,
        category_id=BIGINT,
        appmod_id=BIGINT,
        to_display=INT,
        installation_id=BIGINT,
    ),
    "research_groups": columns(
        id=BIGINT, organization_id=BIGINT, installation_id=BIGINT
    ),
    "base_objects": columns(
        id=BIGINT, name=TEXT, user_id=BIGINT, installation_id=BIGINT
    ),
    "germplasms": columns(id=BIGINT, research_group_id=BIGINT, installation_id=BIGINT),
    "variables": columns(
        id=BIGINT, research_group_id=BIGINT, scale_id=BIGINT, installation_id=BIGINT
    ),
    "field_entities": columns(
        id=BIGINT, research_group_id=BIGINT, installation_id=BIGINT
    ),
    "system_configuration": columns(
        research_group_id=BIGINT,
        configuration_key=TEXT,
        subkey=TEXT,
        installation_id=BIGINT,
    ),
    **{
        name: columns(id=BIGINT, name=TEXT, installation_id=BIGINT)
        for name in LOOKUP_TABLES
    },
}
