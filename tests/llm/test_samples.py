"""The label sample: always the ids with the smallest hashes, however large a label is."""

from pyspark.sql import functions as F

from thermowatch.llm.samples import labelled_sample


def test_takes_the_smallest_hashes_of_each_label(spark):
    rows = spark.range(60_000).selectExpr("id doc_id", "if(id % 100 = 0, 0, 1) quality").unionByName(
        spark.createDataFrame([(None, 1), (70_000, None)], "doc_id long, quality int"))
    hashed = rows.where("doc_id is not null").withColumn("h", F.xxhash64("doc_id")).orderBy("h").collect()
    wanted = {label: [r["doc_id"] for r in hashed if r["quality"] == label][:5000] for label in (0, 1)}
    found = labelled_sample(rows, 5000, "doc_id", "quality").collect()
    assert {label: sorted(r["doc_id"] for r in found if r["quality"] == label) for label in (0, 1)} == {
        label: sorted(ids) for label, ids in wanted.items()}
    assert len(found) == 5600


def test_only_few_rows_are_ranked(spark):
    rows = spark.range(300_000).selectExpr("id doc_id", "1 quality").repartition(4)
    sample = labelled_sample(rows, 5000, "doc_id", "quality")
    sample.collect()
    nodes = [sample._jdf.queryExecution().executedPlan().finalPhysicalPlan()]
    ranked = None
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Sort" and "_hash" in node.toString():
            metric = node.child()
            while not metric.metrics().contains("shuffleRecordsWritten"):
                metric = metric.plan() if metric.nodeName().startswith("ShuffleQueryStage") else metric.children().head()
            ranked = metric.metrics().apply("shuffleRecordsWritten").value()
        children = node.children()
        nodes += [children.apply(i) for i in range(children.size())]
    assert 5000 <= ranked < 6000
