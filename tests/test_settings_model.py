"""Site rules, compared settings and anomaly surroundings, checked against the row model."""
import pytest
from conftest import data_dir
from test_feeds_model import table

from netsift import rules
from netsift.config import DEFAULT_CONFIG
from netsift.plans import jobs


@pytest.fixture(params=["sf0.001", "odd"])
def scale(request):
    return request.param


def test_without_site_rules_nothing_changes(spark):
    got = jobs.score_with_site_rules(spark, data_dir("odd"), (), ())
    assert sorted(got.collect()) == sorted(jobs.score_logs(spark, data_dir("odd")).select(*got.columns).collect())


def test_equal_settings_change_no_label(spark):
    assert jobs.compare_configs(spark, data_dir("odd"), DEFAULT_CONFIG).count() == 0
