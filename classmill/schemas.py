"""Input table schemas and constants for the census and image classification tasks."""

from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

CENSUS_SCHEMA = StructType(
    [
        StructField("record_id", LongType()),
        StructField("age", IntegerType()),
        StructField("workclass", StringType()),
        StructField("fnlwgt", IntegerType()),
        StructField("education", StringType()),
        StructField("education_num", IntegerType()),
        StructField("marital_status", StringType()),
        StructField("occupation", StringType()),
        StructField("relationship", StringType()),
        StructField("race", StringType()),
        StructField("sex", StringType()),
        StructField("capital_gain", IntegerType()),
        StructField("capital_loss", IntegerType()),
        StructField("hours_per_week", IntegerType()),
        StructField("native_country", StringType()),
        StructField("income", StringType()),
    ]
)

TABLE_SCHEMAS = {
    "census_records": CENSUS_SCHEMA,
    "census_files": "file_path string, modified_at timestamp, content string",
    "score_requests": "request_id bigint, received_at timestamp, caller_id bigint, model_version int, payload string",
    "run_log": (
        "entry_id bigint, run_id bigint, parent_run_id bigint, experiment string, run_name string, "
        "logged_at timestamp, metric string, metric_value double, list_value array<string>"
    ),
    "holdout_scores": "run_id bigint, record_id bigint, label int, probability double",
    "picture_files": "file_path string, modified_at timestamp, content binary",
    "picture_tensors": (
        "picture_id bigint, split string, height int, width int, channels int, pixels array<smallint>, label int"
    ),
    "picture_requests": "request_id bigint, received_at timestamp, caller_id bigint, payload string",
    "picture_scores": (
        "run_id bigint, epoch int, picture_id bigint, split string, label int, probabilities array<float>"
    ),
    "idx_files": "file_path string, modified_at timestamp, content binary",
    "entity_calls": (
        "call_id bigint, called_at timestamp, op string, partition_key string, row_key string, "
        "text string, color string, price string"
    ),
}

# Income class names for labels 0 and 1.
INCOME_CLASSES = ("<=50K", ">50K")

# Image class names, indexed by label.
PICTURE_CLASSES = (
    "airplane",
    "automobile",
    "bird",
    "cat",
    "deer",
    "dog",
    "frog",
    "horse",
    "ship",
    "truck",
)

# Input shapes (height, width, channels) of the image and digit networks.
PICTURE_SHAPE = (32, 32, 3)
DIGIT_SHAPE = (28, 28, 1)
DIGIT_CLASS_COUNT = 10

# Random seed for all splits and samples, and the fraction of records used for training.
SEED = 122423
TRAIN_FRACTION = 0.7
SPLITS = ("train", "test")
