"""Role-based views and column masking for the warehouse.

This module only determines what is published for each role. Catalog and file system permissions
must restrict users to their role's namespace. Masked rows still contain names and ages, so they
are not anonymized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from somnolake.warehouse import LAYER_BY_TABLE, LAYERS, Warehouse

# Role names, and the placeholder that unprivileged roles see instead of a hash.
PRIVILEGED_ROLES = ("DE_ROLE", "ACCOUNTADMIN", "SYSADMIN")
STANDARD_ROLES = ("DE_ROLE", "ANALYST_ROLE", "CLINIC_ROLE")
MASK_TEXT = "****MASKED****"

TEXT_MASK = f"'{MASK_TEXT}'"
DATE_MASK = "CAST(NULL AS date)"
MASKS = {
    "dim_patients": {
        "email_hash": TEXT_MASK,
        "phone_hash": TEXT_MASK,
        "date_of_birth": DATE_MASK,
    }
}


def visible_tables(role: str) -> tuple[str, ...]:
    """Return the tables a role can read: every layer if privileged, otherwise analytics only."""
    return tuple(LAYER_BY_TABLE) if role in PRIVILEGED_ROLES else LAYERS["analytics"]


def apply_role_policy(role: str, table: str, df: DataFrame) -> DataFrame:
    """Apply the role's column masks, or raise PermissionError if it cannot read the table."""
    return df.selectExpr(*_masked_select_exprs(role, table, df.columns))


def read_as_role(warehouse: Warehouse, role: str, table: str) -> DataFrame:
    """Read a table through the view that `publish_views` created for the role."""
    _require_visible(role, table)
    return warehouse.spark.table(f"{warehouse.name}_{_namespace_suffix(role)}.{table}")


def publish_views(warehouse: Warehouse, *roles: str) -> None:
    """Create a `<warehouse>_for_<role>` namespace per role, with views of its visible tables."""
    spark = warehouse.spark
    namespaces = {
        role: warehouse.create_namespace(_namespace_suffix(role)) for role in roles
    }
    for table in LAYER_BY_TABLE:
        allowed_roles = [role for role in roles if table in visible_tables(role)]
        if not allowed_roles:
            continue
        warehouse.register(table)
        source = warehouse.qualified(table)
        columns = spark.table(source).columns if table in MASKS else ["*"]
        for role in allowed_roles:
            query = f"SELECT {', '.join(_masked_select_exprs(role, table, columns))} FROM {source}"
            spark.sql(f"CREATE OR REPLACE VIEW {namespaces[role]}.{table} AS {query}")


def _masked_select_exprs(role: str, table: str, columns: list[str]) -> list[str]:
    _require_visible(role, table)
    masks = {} if role in PRIVILEGED_ROLES else MASKS.get(table, {})
    return [f"{masks[name]} AS {name}" if name in masks else name for name in columns]


def _require_visible(role: str, table: str) -> None:
    if table not in visible_tables(role):
        raise PermissionError(f"{role} may not read {table}")


def _namespace_suffix(role: str) -> str:
    """Return the role's namespace suffix.

    Catalog names are case-insensitive, so role names must be upper case to avoid collisions.
    """
    if not (role.isascii() and role.isidentifier() and role.isupper()):
        raise ValueError(f"role name {role!r} is not an upper-case identifier")
    return f"for_{role.lower()}"
