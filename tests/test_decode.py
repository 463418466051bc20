import datetime


from climawatch.operators import decode
from tests import builders

T0 = builders.BASE


def _decoded(spark, values):
    recs = builders.records(spark, values)
    out = decode.decode_readings(recs, keep=["offset"]).orderBy("offset").collect()
    return [(r.event_time, r.temperature, r.humidity, r.sensor_id) for r in out]


def at(s):
    return builders.utc(T0 + s)


def test_payload_edge_cases(spark):
    # Made-up payloads covering every decoding rule.
    cases = [
        ('{"timestamp":%s.999,"temperature":28,"humidity":50,"number_of_sensors":7}' % (T0 + 29), (at(29), 28, 50, 7)),
        ('{"timestamp":"%s.9","temperature":28,"humidity":50,"number_of_sensors":7}' % (T0 + 10), (at(10), 28, 50, 7)),
        ('{"timestamp":%s,"temperature":28.5,"humidity":50,"number_of_sensors":7}' % (T0 + 10), (at(10), None, 50, 7)),
        ('{"timestamp":%s,"temperature":28.0,"humidity":50,"number_of_sensors":7}' % (T0 + 10), (at(10), None, 50, 7)),
        ('{"timestamp":%s,"temperature":"28","humidity":50,"number_of_sensors":7}' % (T0 + 10), (at(10), None, 50, 7)),
        ('{"timestamp":%s,"temperature":3000000000,"humidity":50,"number_of_sensors":7}' % (T0 + 10), (at(10), None, 50, 7)),
        ('{"timestamp":%s,"humidity":50,"sensor":7}' % (T0 + 10), (at(10), None, 50, None)),
        ('{"timestamp":"noon","temperature":28,"humidity":50,"number_of_sensors":7}', (None, 28, 50, 7)),
        ('{"timestamp":"NaN","temperature":28,"humidity":50,"number_of_sensors":7}', (None, 28, 50, 7)),
        ('{"timestamp":"","temperature":28,"humidity":50,"number_of_sensors":7}', (None, 28, 50, 7)),
        ('{"timestamp":%s000,"temperature":28,"humidity":50,"number_of_sensors":7}' % (T0 + 10), (None, 28, 50, 7)),
        ('{"timestamp":1e18,"temperature":28,"humidity":50,"number_of_sensors":7}', (None, 28, 50, 7)),
        ('{"timestamp":%s,"temperature":28' % (T0 + 10), (None, None, None, None)),
        ('not json', (None, None, None, None)),
        ('null', (None, None, None, None)),
        ('[{"timestamp":%s}]' % T0, (None, None, None, None)),
        ('{"timestamp":NaN,"temperature":28}', (None, None, None, None)),
        ('', (None, None, None, None)),
        (None, (None, None, None, None)),
        ('{"timestamp": 12.5, "temperature": -40, "humidity": 0, "number_of_sensors": "105233"}',
         (datetime.datetime(1970, 1, 1, 0, 0, 12), -40, 0, None)),
    ]
    got = _decoded(spark, [c[0] for c in cases])
    for (value, want), have in zip(cases, got):
        assert have == want, value


def test_epoch_seconds_is_finite_double(spark):
    recs = builders.records(spark, ['{"timestamp":"NaN"}', '{"timestamp":"1780272012.5"}', '{"timestamp":1e18}'])
    out = decode.event_times(recs).orderBy("offset").collect()
    assert [r.epoch_seconds for r in out] == [None, 1780272012.5, 1e18]
    assert [r.event_time for r in out] == [None, datetime.datetime(2026, 6, 1, 0, 0, 12), None]


def test_record_bytes_keep_quotes_and_empties(spark):
    recs = builders.records(spark, ["", None, "x"], keys=['"abc"', None, "plain"])
    out = decode.decode_record_bytes(recs).orderBy("offset").collect()
    assert [(r.key, r.value) for r in out] == [('"abc"', ""), (None, None), ("plain", "x")]
