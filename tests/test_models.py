"""Identity clusters against a union-find, and the approval model's held-out accuracy."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Observation
from pyspark.sql import functions as F

from adtrail import jobs
from adtrail.operators.graph import connected_components
from conftest import sf_dir


def _union_find(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_by_via = {}
    for node, via in links:
        if node is None or via is None:
            continue
        if via in first_by_via:
            a, b = find(node), find(first_by_via[via])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first_by_via[via] = node
    comp = {n: find(n) for n in nodes}
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    return {n: (c, sizes[c]) for n, c in comp.items()}


def test_components_on_a_chain_and_a_star(spark):
    # Made-up devices and logins: a chain d1-d2-d3-d4 and a star around login s.
    links = [("d1", "a"), ("d2", "a"), ("d2", "b"), ("d3", "b"), ("d3", "c"), ("d4", "c"),
             ("e1", "s"), ("e2", "s"), ("e3", "s"), ("f1", None)]
    nodes = spark.createDataFrame([(n,) for n, _ in links] + [("g1",)], "n string")
    edges = spark.createDataFrame(links, "n string, v string")
    got = {r.n: (r.component, r.size) for r in connected_components(nodes, edges, "n", "v").collect()}
    assert got == _union_find({n for n, _ in links} | {"g1"}, links)


def test_identity_clusters_match_union_find_on_odd_rows(spark):
    folder = sf_dir("odd")
    got = {r.user_id: (r.cluster, r.tamanho) for r in jobs.device_identity_clusters(spark, folder).collect()}
    ex = jobs.read_exports(spark, folder)
    nodes = {r.user_id for r in ex.installs.select("user_id").union(ex.events.select("user_id")).distinct().collect()}
    links = [(r.user_id, r.customer_user_id) for r in
             ex.installs.select("user_id", "customer_user_id").union(ex.events.select("user_id", "customer_user_id"))
             .distinct().collect()]
    expected = _union_find(nodes, links)
    assert got == expected
    assert max(size for _, size in got.values()) > 1


def test_approval_model_holds_out_a_fifth_and_ranks_well(spark):
    folder = sf_dir("sf0.01")
    scored = jobs.order_approval_model(spark, folder)
    orders = jobs._layers(spark, folder).conversion_fact.count()
    held = scored.count()
    assert 0.15 * orders < held < 0.25 * orders
    auc = BinaryClassificationEvaluator(rawPredictionCol="probabilidade", labelCol="_y").evaluate(
        scored.withColumn("_y", F.col("label").cast("double")))
    assert auc >= 0.85, auc
    assert scored.where((F.col("probabilidade") < 0) | (F.col("probabilidade") > 1)).count() == 0


def test_model_scores_after_bronze_load_in_same_session(spark):
    folder = sf_dir("sf0.001")
    jobs.bronze_load_audit(spark, folder).collect()
    assert jobs.order_approval_model(spark, folder).count() > 0


def test_model_scores_after_an_observed_query_in_same_session(spark):
    observation = Observation()
    spark.range(3).observe(observation, F.count(F.lit(1)).alias("n")).collect()
    assert observation.get == {"n": 3}
    assert len(jobs.order_approval_model(spark, sf_dir("sf0.001")).collect()) > 0
