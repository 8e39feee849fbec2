"""What one application stores, the next one finds."""

import subprocess
import sys
from pathlib import Path

import postscore

APPLICATION = """
import sys
from postscore.plans import common, dashboards
from postscore.session import build_session
shared, tables = sys.argv[1:]
spark = build_session("local[2]", **{"spark.ui.enabled": "false", "spark.checkpoint.dir": shared, "spark.sql.shuffle.partitions": "4"})
store = common.model_store(spark, tables)
trained = store.has("copy")
model = common.stored_model(spark, tables, "copy" if trained else common.PRODUCTION_MODEL)
if not trained:
    store.save("copy", model)
rows = dashboards.latest_prediction_per_document(spark, tables)
print("found", trained, len(model.stages), rows.count(), rows.inputFiles()[0].split("/v=")[1][0])
"""


def run(shared, tables, application=APPLICATION) -> list[str]:
    command = [sys.executable, "-c", application, str(shared), tables]
    top = Path(postscore.__file__).parents[1]
    out = subprocess.run(command, capture_output=True, text=True, check=True, cwd=top)
    return [line for line in out.stdout.splitlines() if line.startswith("found")][0].split()[1:]


def test_second_application_loads_the_model_and_merges_into_the_table(tmp_path, data_root):
    tables = f"{data_root}/sf0.001"
    first, second = run(tmp_path, tables), run(tmp_path, tables)
    assert first[0] == "False" and second[0] == "True"
    assert first[1:3] == second[1:3]
    assert (first[3], second[3]) == ("0", "1")


SCORING = """
import sys
from postscore.plans import common, service, training
from postscore.session import build_session
shared, tables = sys.argv[1:]
spark = build_session("local[2]", **{"spark.ui.enabled": "false", "spark.checkpoint.dir": shared, "spark.sql.shuffle.partitions": "4"})
store = common.model_store(spark, tables)
if store.active() is None:
    rows = {r.model: r for r in training.retrain_and_promote_model(spark, tables).collect()}
    assert rows["retrained"].is_active == (rows["retrained"].auc > rows["prod_m3"].auc) != rows["prod_m3"].is_active
    # Promote the new model even if it is worse, so that the next application must find it.
    store.promote("retrained")
    # A version saved later is not active.
    store.save("retrained", common.stored_model(spark, tables, common.PRODUCTION_MODEL))
else:
    training.train_classifier = None
results = service.score_and_postprocess_stream(spark, tables, model=common.active_model(spark, tables))
production = service.score_and_postprocess_stream(spark, tables)
print("found", store.active(), results.count(), results.exceptAll(production).count() > 0, round(results.selectExpr("sum(probability)").first()[0], 9))
"""


def test_second_application_scores_with_the_promoted_model(tmp_path, data_root):
    tables = f"{data_root}/sf0.01"
    first, second = run(tmp_path, tables, SCORING), run(tmp_path, tables, SCORING)
    assert first == second and first[0] == "retrained/v=0" and first[2] == "True"
