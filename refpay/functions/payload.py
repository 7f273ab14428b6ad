"""Reading fields out of the checkout order payload (a JSON text column).

The affiliate field is usually a JSON-encoded string holding a small object,
for example ``"{\\"affiliate_id\\": \\"af12\\"}"``; sometimes it is a plain
object, ``direct``, JSON null, or missing. All extraction stays in JVM-side
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from refpay.functions.text import non_empty

AFFILIATE_PATH = "$.v.purchase.contact.cart_affiliate_id"
SUBSCRIPTION_PATH = "$.purchase.subscription_id"
PURCHASE_PATH = "$.v.purchase"
AFFILIATE_MARK = "affiliate_id"


def _wrapped(text: Column) -> Column:
    """The text as the only member of an object, so that reading a path fails unless all of it is one JSON value."""
    return F.concat(F.lit('{"v":'), text, F.lit("}"))


def is_valid_json(text: Column) -> Column:
    """True when the text is one JSON value, False when not, NULL for NULL; repeated keys are allowed."""
    return F.when(text.isNotNull(), F.get_json_object(_wrapped(text), "$.v").isNotNull() | (F.trim(text) == "null"))


def affiliate_text(payload: Column) -> Column:
    """The affiliate field as text: a string's unescaped contents or an object's JSON text.

    NULL when the payload is not valid JSON, the field is missing or JSON null.
    """
    return F.get_json_object(_wrapped(payload), AFFILIATE_PATH)


def mentions_affiliate(raw: Column) -> Column:
    """Whether the affiliate text names the affiliate key (case-sensitive)."""
    return raw.contains(AFFILIATE_MARK)


def names_affiliate_key(raw: Column) -> Column:
    """The looser production filter: ``affiliate``, any one character, then ``id``, so ``affiliate-id`` passes too."""
    return raw.like("%affiliate_id%")


def referrer_by_position(raw: Column, position: int = 3) -> Column:
    """The production rule: the piece at ``position`` of the text split on double quotes.

    So ``{"affiliate_id": "af1"}`` yields ``af1``, and the first value wins
    whatever its key. NULL when there are too few pieces or the piece is empty.
    """
    return non_empty(F.get(F.split(raw, '"'), position))


def referrer_by_key(payload: Column) -> Column:
    """The affiliate code read by its field name ``affiliate_id``, verbatim.

    The field's text (a string's contents or an object) is parsed as JSON; NULL
    when either level is not valid JSON, the key is absent, its value is JSON
    null, or the text is empty.
    """
    return referrer_in_text(affiliate_text(payload))


def referrer_in_text(raw: Column) -> Column:
    """``affiliate_id`` of an affiliate text that is itself JSON; NULL otherwise or when empty."""
    return F.when(is_valid_json(raw), non_empty(F.get_json_object(raw, "$." + AFFILIATE_MARK)))


def payload_subscription_id(payload: Column) -> Column:
    """The checkout's own subscription id, as text."""
    return F.get_json_object(payload, SUBSCRIPTION_PATH)


def has_purchase_object(payload: Column) -> Column:
    """True when the payload's ``purchase`` member is a JSON object."""
    return F.coalesce(F.get_json_object(_wrapped(payload), PURCHASE_PATH).startswith("{"), F.lit(False))
