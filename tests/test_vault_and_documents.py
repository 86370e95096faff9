"""Token vault and drift of nested documents. Names and documents are made up for these tests."""

import datetime as dt
import json
from concurrent.futures import ThreadPoolExecutor

from caudal.plans import gold, ingest
from caudal.sources.vault import TokenVault


def test_vault_gives_each_value_one_token(spark, tmp_path):
    vault = TokenVault(spark, str(tmp_path / "vault"))
    batches = [spark.createDataFrame([("name", f"N{k}") for k in range(a, a + 60)] + [("email", f"N{a}"), ("name", None)], "kind string, value string")
               for a in (0, 30, 0, 50)]
    with ThreadPoolExecutor(4) as pool:  # batches taken in at the same time
        seen = [{(r.kind, r.value): r.token for r in rows} for rows in pool.map(lambda b: vault.add(b).collect(), batches)]
    final = {(r.kind, r.value): r.token for r in vault.add(batches[0]).collect()}
    assert len(final) == 110 + 3 == len(set(final.values()))
    for rows, batch in zip(seen, batches):
        assert all(rows[r.kind, r.value] == final[r.kind, r.value] for r in batch.filter("value is not null").collect())
    token = final["name", "N7"]
    assert [tuple(r) for r in vault.resolve(spark.createDataFrame([(token,), ("none",)], "token string")).orderBy("value").collect()] == [
        ("none", None, None), (token, "name", "N7")]


def test_customer_vault_lasts_and_hides_values(spark, fresh_lake, data_dir):
    src = f"{data_dir}/odd"
    first = {(r.kind, r.value): tuple(r)[2:] for r in gold.customer_token_vault(spark, src).collect()}
    assert {(r.kind, r.value): tuple(r)[2:] for r in gold.customer_token_vault(spark, src).collect()} == first
    customers = {}
    for r in gold.clean_customers(spark.read.parquet(f"{src}/crm_customers.parquet")).collect():
        for kind in gold.PERSONAL:
            if r[kind] is not None:
                customers.setdefault((kind, r[kind]), []).append((r.updated_at, r.customer_id))
    assert {k: v[1:] for k, v in first.items()} == {k: (min(t for t, _ in v), len({c for _, c in v})) for k, v in customers.items()}
    hidden = spark.read.parquet(f"{fresh_lake}/gold/tokenized_customers")
    assert hidden.count() == spark.read.parquet(f"{src}/crm_customers.parquet").count() and not set(gold.PERSONAL) & set(hidden.columns)
    assert {r.email_token for r in hidden.collect()} - {None} == {v[0] for (kind, _), v in first.items() if kind == "email"}


def _fields(value, path=""):
    """Every path of a document with its type."""
    names = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
    kids = [(f"{path}.{k}" if path else k, v) for k, v in value.items()] if isinstance(value, dict) else (
        [(f"{path}[]", v) for v in value] if isinstance(value, list) else [])
    return {(p, names.get(type(v), "number")) for p, v in kids}.union(*[_fields(v, p) for p, v in kids])


def test_fields_that_appear_or_change_type(spark, fresh_lake, caplog):
    days = [dt.date(2025, m, 1) for m in (1, 2, 3)]
    texts = [(days[0], '{"a": "x", "c": {"p": "1"}}'), (days[0], '{"a": "x",  "c": {"p": null, "q": 1.5}}'), (days[0], None), (days[0], "no json"),
             (days[1], '{"a": "y", "c": {"p": ["1", "2", {"deep": [[true]]}]}}'), (days[2], '{"a": ["z"], "c": {}, "é.k": 1}'), (days[2], '{"a": "z"}')]
    found = ingest.document_drift(spark.createDataFrame(texts, "delivery date, text string"), "made-up").collect()
    wanted, paths, types = {}, set(), set()
    for day in days:
        here = [_fields(json.loads(t)) for d, t in texts if d == day and t and t[0] == "{"]
        for field in set().union(*here):
            change = "new" if field[0] not in paths else "retyped" if field not in types else "known"
            wanted[day, *field] = (sum(field in f for f in here), change)
        types |= set().union(*here)
        paths = {p for p, _ in types}
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == wanted
    assert len(caplog.records) == sum(change != "known" for (day, *_), (_, change) in wanted.items() if day > days[0])
    stored = spark.read.parquet(f"{fresh_lake}/raw/documents/made-up")
    assert sorted(map(str, [(r.delivery, r.text) for r in stored.collect()])) == sorted(map(str, texts))
