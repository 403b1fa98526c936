import re

import pytest

from optlake.operators import spread
from optlake.plans import jobs
from optlake.sources.landed import read_landed


@pytest.mark.parametrize("job", ["put_call_parity_report", "option_order_flow", "sample_quotes"])
def test_number_of_tasks_follows_the_rows(spark, sf0001, monkeypatch, capsys, job):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 100)
    getattr(jobs, job)(spark, sf0001).explain()
    tasks = [int(n) for n in re.findall(r", (\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out)]
    assert max(tasks) * 100 >= read_landed(spark, sf0001, "option_quote").count()
