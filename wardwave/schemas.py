"""Schema definitions for the service's tables.

Every ``timestamp`` is an absolute point in time. Voltages are in mV, heart rates in beats per minute and ``fs`` in
samples per second. ``signame`` identifies a patient's record and is always matched exactly.
"""

LEADS = ("ecg1", "ecg2", "ecg3")
HR_COLUMNS = ("hr1", "hr2", "hr3")

# Unique key: at most one sample and one heart-rate reading per patient and timestamp.
PATIENT_TIME_KEY = ("signame", "time")
# Sort key that reproduces the topic's delivery order.
ARRIVAL_ORDER = ("arrived_at", "msg_id")
# Sort key for a patient's heart-rate rows; the last row is the current reading.
READING_ORDER = ("time", "batchnum", "id")

SAMPLES = "id bigint, batchnum bigint, signame string, time timestamp, ecg1 float, ecg2 float, ecg3 float"
HEART_RATES = "id bigint, batchnum bigint, signame string, time timestamp, hr1 float, hr2 float, hr3 float"
# The jobs also store the number of samples used to compute each row's heart rates.
STORED_HEART_RATES = f"{HEART_RATES}, n_samples bigint"
MESSAGES = "msg_id bigint, shard int, arrived_at timestamp, value string"
REJECTED_MESSAGES = f"{MESSAGES}, reject_reason string"

MANIFEST_LINES = "line_no bigint, line string"
FILE_LINES = "file_name string, line_no bigint, line string"
FILE_CONTENTS = "file_name string, content string"

RECORD_HEADERS = (
    "signame string, fs double, n_sig int, sig_len bigint, "
    "units array<string>, sig_name array<string>, comments array<string>"
)
RECORD_FRAMES = "signame string, idx bigint, channels array<double>"

SEGMENTS = "segment_id bigint, signame string, window_start timestamp, lead string, fs double, signal array<double>"
BEAT_ANNOTATIONS = "segment_id bigint, peak_idx int, label string"
ADVERSE_EVENTS = "event_id bigint, signame string, onset timestamp, kind string"
