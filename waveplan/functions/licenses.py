"""Column functions for a cloud account's nested licenses, each with a SKU and an array of service plans."""

from pyspark.sql import Column
from pyspark.sql.functions import array_compact, concat_ws, flatten, lit

from waveplan.functions.text import key


def flatten_service_plans(licenses: Column) -> Column:
    """Flatten the non-null service plans of all licenses into one array, preserving order and duplicates."""
    return array_compact(flatten(array_compact(licenses["service_status"])))


def plan_label(plan: Column) -> Column:
    """Format a service plan as `name=status`, treating nulls as empty strings."""
    return concat_ws(
        "", plan["service_plan"]["service_name"], lit("="), plan["provisioning_status"]
    )


def is_working_mail_plan(plan: Column) -> Column:
    """Check whether a service plan provides a mailbox and was provisioned successfully."""
    is_mail_plan = key(plan["service_plan"]["service_name"]).startswith("mail_")
    return is_mail_plan & (key(plan["provisioning_status"]) == "success")
