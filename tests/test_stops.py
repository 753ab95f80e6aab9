"""Jobs that must stop: repeated installs per device, repeated gold keys."""

import pytest

from adtrail import jobs
from adtrail.plans.gold import RepeatedInstallError
from conftest import sf_dir


def test_gold_stops_on_devices_with_several_installs(spark):
    with pytest.raises(RepeatedInstallError) as err:
        jobs.gold_user_dimension(spark, sf_dir("odd"))
    assert "more than one install row" in str(err.value)


def test_gold_key_check_passes_and_reports_sizes(spark):
    rows = {r.table: (r.linhas, r.repetidas) for r in jobs.gold_key_check(spark, sf_dir("sf0.001")).collect()}
    assert set(rows) == {"dim_usuario", "ft_instalacao", "ft_conversao"}
    assert all(rep == 0 for _, rep in rows.values())
