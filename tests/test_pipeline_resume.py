"""The end-to-end pipeline resumes finished stages instead of redoing them."""

import os
import tempfile

from riskloom.plans.pipeline import CreditRiskPipeline, PipelineSettings


def _files(folder):
    out = {}
    for root, _, names in os.walk(folder):
        for n in names:
            if n.startswith("part-"):
                p = os.path.join(root, n)
                out[p] = os.path.getmtime(p)
    return out


def test_stopped_run_resumes_from_the_last_finished_stage(spark, data_root):
    out = tempfile.mkdtemp(prefix="riskloom-run-")
    settings = PipelineSettings(cluster_restarts=2, n_trees=10)
    first = CreditRiskPipeline(spark, f"{data_root}/sf0.001", out_dir=out, settings=settings)
    first.build_features()  # the run stops after the feature job
    features_before = _files(os.path.join(out, "features"))
    assert features_before and not os.path.exists(os.path.join(out, "scaler"))

    resumed = CreditRiskPipeline(spark, f"{data_root}/sf0.001", out_dir=out, settings=settings)
    decisions = resumed.run().collect()
    assert _files(os.path.join(out, "features")) == features_before
    for stage in ("scaler", "forest", "risk_profiles", "attributions", "loan_decisions"):
        assert os.path.exists(os.path.join(out, stage, "_SUCCESS"))
    assert len({r.request_id for r in decisions}) == len(decisions) > 0
    again = CreditRiskPipeline(spark, f"{data_root}/sf0.001", out_dir=out, settings=settings).run().collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, decisions))
