"""Nested records: catalog documents, score maps and rating arrays."""

DOCS = "doc_id bigint, body string"
# Catalog documents made up for the test, including broken ones.
BODIES = [
    (1, '{"products": [{"id": "P1", "name": "A", "price": 150, "vendor": {"name": "V", "address": {"city": "X"}}},'
        ' {"id": "P2", "name": "B", "price": "120.50", "categories": ["c"]}, {"id": "P3", "name": "A", "price": true}]}'),
    (2, '{"products": []}'),
    (3, '{"products": [{"id": "P1", "name": "A"'),
    (4, '{"feed": "x"}'),
    (5, '{"products": [{"id": "P9", "name": "Z", "price": "99.99"}]}'),
]


REVIEWS = "review_id bigint, marks map<string,bigint>, attendance bigint, ratings array<int>"


def test_case_normalization_matches_python_on_products(spark, sf):
    import re

    from sluice.plans import shop_jobs
    from sluice.sources.files import read_table

    src = {r.product_id: r for r in read_table(spark, sf, "shop_products").collect()}
    for r in shop_jobs.normalize_case(spark, sf).collect():
        orig = next(v for k, v in src.items() if k.upper() == r.product_id)
        assert r.product_name == orig.product_name.upper()
        assert r.category == (orig.category.upper() if orig.category is not None else None)
        words = re.sub(r"\s+", " ", orig.product_name).strip().split(" ")
        assert r.name_title == " ".join(w.capitalize() for w in words)


def _py_price(p):
    v = p.get("price") if isinstance(p, dict) else None
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, (int, float)):
        return float(v)
    try:
        return float(str(v).strip())
    except ValueError:
        return None
