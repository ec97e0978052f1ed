"""Column names and filter predicates shared across the library."""

from reelkin.functions.numbers import is_finite

USER_ITEM = ["user_id", "item_id"]

IDS_NOT_NULL = "user_id IS NOT NULL AND item_id IS NOT NULL"
IS_VALID_RATING = f"{IDS_NOT_NULL} AND {is_finite('rating')}"
