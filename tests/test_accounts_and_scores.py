"""Account rings, calibration and exports against plain solvers. All rows are made up for the tests."""

import random

import numpy as np
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import functions as F

from payvigil.operators import calibration, rings
from payvigil.plans import jobs, queries
from payvigil.sources import exports, schemas
from payvigil.sources.store import TableStore


def test_rings_equal_a_walk_through_the_graph(spark):
    r = random.Random(8)
    rows = [(f"t{i}", f"u{r.randrange(300)}", f"d{r.randrange(420)}") for i in range(700)]
    rows += [(f"h{i}", f"hot{i:04d}", "shared") for i in range(1500)]  # one device serves most users
    rows += [(f"c{i}{j}", f"chain{i:03d}", f"link{i + j}") for i in range(90) for j in (0, 1)]
    rows += [("x1", "Straße", "D"), ("x2", "STRASSE", "d")]
    frauds = {t for t, _, _ in rows if r.random() < 0.2}
    labels = spark.createDataFrame([(t, int(t in frauds)) for t, _, _ in rows[::2]], "transaction_id string, is_fraud int")
    got = rings.account_rings(spark.createDataFrame(rows, "transaction_id string, user_id string, device_id string"), labels).collect()

    users, devices = {}, {}
    for _, u, d in rows:
        users.setdefault(u, set()).add(d)
        devices.setdefault(d, set()).add(u)
    expected, known = {}, {t for t, _, _ in rows[::2]} & frauds
    for start in sorted(users):
        if start in expected:
            continue
        ring, open_users = {start}, [start]
        while open_users:
            new = set().union(*(devices[d] for d in users[open_users.pop()])) - ring
            ring |= new
            open_users += new
        own = [t for t, u, _ in rows if u in ring]
        figures = (min(ring), len(ring), len(set().union(*(users[u] for u in ring))), len(own), len(known.intersection(own)))
        expected.update(dict.fromkeys(ring, figures))
    assert {row["user_id"]: tuple(row)[1:] for row in got} == expected and len(got) == len(expected)
    empty = rings.account_rings(spark.createDataFrame([], "transaction_id string, user_id string, device_id string"), labels)
    assert empty.count() == 0


def pooled(score, fraud):
    """Isotonic fit by pooling neighbours, one value for each distinct score."""
    xs = np.unique(score)
    blocks = []
    for x in xs:
        own = fraud[score == x]
        blocks.append([own.sum(), len(own), 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    return xs, np.concatenate([np.full(n, total / rows) for total, rows, n in blocks])


def test_calibration_equals_a_plain_solver(spark, tmp_path):
    r = np.random.default_rng(4)
    rows = []
    for version, digits in (("a", 2), ("b", 6)):  # the first version's scores tie often
        score = r.random(900).round(digits)
        rows += [(f"{version}{i}", version, float(s), int(r.random() < s**2)) for i, s in enumerate(score)]
    rows += [("n1", "a", float("nan"), 1), ("n2", "a", None, 1), ("n3", "unlabeled", 0.5, None), ("n4", None, 0.5, None)]
    data = spark.createDataFrame(rows, "transaction_id string, model_version string, fraud_score double, is_fraud int")
    labels = data.where("is_fraud is not null and transaction_id not like '%7'")
    store = TableStore(spark, str(tmp_path))
    got = {x["transaction_id"]: x["calibrated_score"] for x in jobs.recalibrate_scores(store, data, labels).collect()}
    assert len(got) == len(rows) and all(got[n] is None for n in ("n1", "n2", "n3", "n4"))
    for version in "ab":
        own = [x for x in rows if x[1] == version and x[0][0] == version]
        fitted = [x for x in own if not x[0].endswith("7")]
        xs, ys = pooled(np.array([x[2] for x in fitted]), np.array([x[3] for x in fitted]))
        assert np.allclose([got[x[0]] for x in own], np.interp([x[2] for x in own], xs, ys), atol=1e-12)
        assert np.isclose(np.mean([got[x[0]] for x in fitted]), np.mean([x[3] for x in fitted]))
    again = calibration.recalibrate(data, {"b": IsotonicRegressionModel.load(f"{tmp_path}/calibration/b")})
    assert {x["transaction_id"]: x["calibrated_score"] for x in again.where("model_version = 'b'").collect()} == {k: v for k, v in got.items() if k[0] == "b"}


def test_exported_scores_read_back(spark, tmp_path):
    rows = [("a", "2025-04-02 00:00:00", 0.1 + 0.2, 'HI"GH\\', " x ", ["amount", 'q"\\\n,", "é', None], "v"),
            ("b", "2025-03-30 02:30:00.000120", 1e-17, "", None, [], "v"), ("c", None, None, "LOW", "approve", None, None)]
    names = [f.name for f in schemas.SCORES.fields]
    scores = spark.createDataFrame(rows, "a string, b string, c double, d string, e string, f array<string>, g string").toDF(*names)
    scores = scores.withColumn("score_timestamp", F.col("score_timestamp").cast("timestamp_ntz"))
    path = str(tmp_path / "out")
    for _ in range(2):  # a rerun replaces the export
        written = {r["transaction_id"]: r for r in exports.export_scores(scores, path).collect()}
    assert written["a"]["score_timestamp"] == "2025-04-02T00:00:00+00:00"
    assert written["b"]["score_timestamp"] == "2025-03-30T02:30:00.000120+00:00"
    assert written["a"]["reason_codes"] == r'["amount", "q\"\\\n,\", \"é", null]' and written["b"]["reason_codes"] == "[]"
    assert sorted(exports.read_exported_scores(spark, path).collect()) == sorted(scores.collect())


def test_later_payments_leave_the_serving_state(spark, data_dir, tmp_path):
    feed = spark.read.parquet(f"{data_dir}/sf0.001/payments.parquet")
    feed.where("timestamp < '2025-03-20'").write.parquet(str(tmp_path / "payments.parquet"))
    before = queries.publish_serving_state(spark, str(tmp_path))
    after = queries.publish_serving_state(spark, f"{data_dir}/sf0.001")
    assert before.exceptAll(after).count() == after.exceptAll(before).count() == 0
