import pandas as pd

from climawatch.plans import alert_topic, monitoring
from tests import oracle


def test_minutes_and_hours_are_utc_in_any_session_zone(spark, odd):
    from climawatch.plans import lateness
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        oracle.assert_same(monitoring.ingest_rate(spark, odd), monitoring.INGEST_RATE_SQL, odd)
        oracle.assert_same(alert_topic.alert_code_counts_hourly(spark, odd), alert_topic.ALERT_CODE_COUNTS_SQL, odd)
        oracle.assert_same(monitoring.hourly_sensor_summary(spark, odd), monitoring.HOURLY_SUMMARY_SQL, odd)
        oracle.assert_same(lateness.watermark_by_minute(spark, odd), lateness.WATERMARK_BY_MINUTE_SQL, odd)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
