from optlake.session import COMPILE_HUGE_METHODS, session_settings


def test_defaults_and_overrides():
    s = session_settings({"spark.sql.shuffle.partitions": "8"})
    assert s["spark.sql.adaptive.enabled"] == "true" and s["spark.ui.enabled"] == "false"
    assert s["spark.sql.shuffle.partitions"] == "8"
    assert "spark.executor.extraJavaOptions" not in s


def test_huge_methods_option_appends_to_given_options():
    s = session_settings({"spark.executor.extraJavaOptions": "-XX:+UseG1GC"}, compile_huge_methods=True)
    assert s["spark.executor.extraJavaOptions"] == f"-XX:+UseG1GC {COMPILE_HUGE_METHODS}"
    assert s["spark.driver.extraJavaOptions"] == COMPILE_HUGE_METHODS
