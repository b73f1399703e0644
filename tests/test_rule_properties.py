"""Column rules checked against plain-Python statements of the same rules on generated values."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerline.functions import cleaning as C

WS = " \t\r\n\u00a0"
pieces = st.sampled_from(["", " ", "\t", "\u00a0", "\r\n", "m", "M", "s", "f", "Female", "usa", "US", "de",
                          "United States", "NAS", "nas", "CS-1", "-", "yes", "No", "x", "é"])
texts = st.one_of(st.none(), st.lists(pieces, max_size=5).map("".join))


def py_trim(v):
    return None if v is None else v.strip(WS)


def py_decode(v, mapping):
    key = None if v is None else v.strip(WS).upper()
    return mapping.get(key, "n/a")


def py_synonyms(v, groups):
    key = None if v is None else v.strip(WS).upper()
    for label, spellings in groups.items():
        if key in spellings:
            return label
    return "n/a"


def py_country(v):
    t = py_trim(v)
    if t is not None and t.upper() in ("US", "USA", "UNITED STATES", "UNITED STATES OF AMERICA"):
        return "United States"
    if t is not None and t.upper() == "DE":
        return "Germany"
    if t is None or t == "":
        return "n/a"
    return t


def py_strip_nas(v):
    return v[3:] if v is not None and v.startswith("NAS") else v


SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(texts, min_size=1, max_size=40))
def test_text_rules_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    out = df.select(C.trim_text("v"), C.decode_codes("v", C.MARITAL_STATUS), C.map_synonyms("v", C.ERP_GENDER),
                    C.normalize_country("v"), C.strip_prefix("v", "NAS"), C.remove_separator("v")).collect()
    for v, row in zip(values, out):
        assert tuple(row) == (py_trim(v), py_decode(v, C.MARITAL_STATUS), py_synonyms(v, C.ERP_GENDER),
                              py_country(v), py_strip_nas(v), None if v is None else v.replace("-", ""))


nums = st.one_of(st.none(), st.integers(min_value=-50, max_value=50))


def py_repair(s, q, p):
    expected = None if p is None or q is None else abs(p * q)
    if s is None or s <= 0 or (expected is not None and s != expected):
        return expected
    return s


def py_price(s, q, p):
    if p is None or p <= 0:
        return None if s is None or q is None or q == 0 else s / q
    return float(p)


@SETTINGS
@given(st.lists(st.tuples(nums, nums, nums), min_size=1, max_size=60))
def test_sales_repairs_match_python(spark, rows):
    df = spark.createDataFrame(rows, "s long, q long, p long")
    out = df.select(C.repair_amount("s", "q", "p"), C.derive_price("s", "q", "p")).collect()
    for (s, q, p), row in zip(rows, out):
        assert row[0] == py_repair(s, q, p)
        assert row[1] == py_price(s, q, p)
