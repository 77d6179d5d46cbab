"""Track erased customers and users whose data must be excluded from the warehouse."""

from pyspark.sql import DataFrame

from siloweave.operators.joins import lookup_join
from siloweave.schema import BIGINT, INSTALLATION_COL, ORGANIZATION_KEY, columns
from siloweave.sinks.tables import Table

ERASED_ORGANIZATIONS_SCHEMA = columns(installation_id=BIGINT, organization_id=BIGINT)
ERASED_USERS_SCHEMA = columns(installation_id=BIGINT, user_id=BIGINT)


class ErasureStore:
    """ID-only suppression list, applied on every load because the sources still hold the data."""

    def __init__(self, organizations: Table, users: Table):
        self.organizations = organizations
        self.users = users

    def record(self, requests: DataFrame, members: DataFrame) -> None:
        """Record the requested organizations and the ``members`` of any erased organization."""
        requested_keys = requests.select(ORGANIZATION_KEY).dropna()
        self.organizations.append(requested_keys.subtract(self.organizations.read()))
        erased_members = lookup_join(
            members, self.organizations.read(), ORGANIZATION_KEY, "left_semi"
        )
        self.users.append(
            erased_members.select(ERASED_USERS_SCHEMA.names).subtract(self.users.read())
        )

    def without_erased(self, df: DataFrame, user_column: str = "user_id") -> DataFrame:
        """Filter out erased users and, if ``df`` has ``organization_id``, erased organizations."""
        if not self.organizations.exists():
            return df
        user_key = [INSTALLATION_COL, user_column]
        filtered_df = lookup_join(
            df, self.users.read().toDF(*user_key), user_key, "left_anti"
        )
        if "organization_id" in df.columns:
            filtered_df = lookup_join(
                filtered_df, self.organizations.read(), ORGANIZATION_KEY, "left_anti"
            )
        return filtered_df.select(df.columns)
