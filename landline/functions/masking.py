"""Role-dependent masking of personal data.

A mask is a projection chosen by the reader's role: the ``ADMIN`` role sees values unchanged,
every other role sees them masked. Masks are applied to published outputs only, after joins and
grouping, so that no join key is ever replaced by a constant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ADMIN = "ADMIN"
DEFAULT_ROLE = "ANALYST"

# Replacement texts of the three masks.
EMAIL_MASK = "*****@"
PHONE_MASK_SUFFIX = "***-****"
CUSTOMER_ID_MASK = "XXXXXX"


def mask_email(email: Column | str, role: str = DEFAULT_ROLE) -> Column:
    """Replace the longest prefix (at least one character) ending in '@' with '*****@'."""
    c = F.col(email) if isinstance(email, str) else email
    if role == ADMIN:
        return c
    return F.regexp_replace(c, F.lit(r"(?s)^.+@"), F.lit(EMAIL_MASK))


def mask_phone(phone: Column | str, role: str = DEFAULT_ROLE) -> Column:
    """Keep the first five characters and append '***-****'; NULL stays NULL."""
    c = F.col(phone) if isinstance(phone, str) else phone
    if role == ADMIN:
        return c
    return F.concat(F.substring(c, 1, 5), F.lit(PHONE_MASK_SUFFIX))


def mask_customer_id(customer_id: Column | str, role: str = DEFAULT_ROLE) -> Column:
    """Replace the id by 'XXXXXX', NULL included."""
    c = F.col(customer_id) if isinstance(customer_id, str) else customer_id
    if role == ADMIN:
        return c
    return F.lit(CUSTOMER_ID_MASK)


CUSTOMER_MASKS = {"email": mask_email, "phone_number": mask_phone, "customer_id": mask_customer_id}


def masked_table(df: DataFrame, masks: dict | None = None, role: str = DEFAULT_ROLE) -> DataFrame:
    """Apply ``{column: mask}`` for ``role``, keeping column order and every other column."""
    masks = CUSTOMER_MASKS if masks is None else masks
    return df.withColumns({name: fn(F.col(name), role) for name, fn in masks.items() if name in df.columns})
