"""Plain-Python models of the record semantics, used as independent oracles."""

import json
import math
import re

_NUMERIC = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")


def _reject_constant(name):
    raise ValueError(name)


def read_json(text):
    """First complete JSON value of the text (trailing text ignored, last
    duplicate key wins); None when the text is null, empty or malformed."""
    if text is None or text.strip() == "":
        return None
    try:
        value, _ = json.JSONDecoder(parse_constant=_reject_constant).raw_decode(text.lstrip())
    except ValueError:
        return None
    return ("ok", value)


def numeric_string(s):
    t = s.strip(" ")
    if _NUMERIC.match(t):
        return float(t)
    if t in ("NaN", "Infinity", "+Infinity", "-Infinity"):
        return float(t.replace("+", ""))
    return None


def lenient_amount(value):
    if not isinstance(value, dict) or "amount" not in value:
        return 0.0
    a = value["amount"]
    if isinstance(a, bool):
        return 1.0 if a else 0.0
    if isinstance(a, (int, float)):
        return float(a)
    if isinstance(a, str):
        n = numeric_string(a)
        return 0.0 if n is None else n
    return 0.0


def lenient_type(value):
    if not isinstance(value, dict) or value.get("type") is None:
        return "unknown"
    t = value["type"]
    if isinstance(t, (dict, list)):
        return ""
    if isinstance(t, bool):
        return "true" if t else "false"
    return str(t)


def alerts(amount, threshold):
    return not math.isnan(amount) and amount >= threshold
