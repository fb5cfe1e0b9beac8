"""Input table schemas for the developer survey and the review site's ratings, words, texts and users."""

SURVEY_COLUMN_COUNT = 129

# Names of the survey columns that jobs use, keyed by position in the file. Other columns get positional names.
SURVEY_POSITIONS = {
    0: "respondent",
    3: "country",
    51: "currency",
    52: "salary",
    53: "salary_type",
    65: "tools",
    128: "remarks",
}
SURVEY_COLUMNS = [
    SURVEY_POSITIONS.get(position, f"q{position:03d}")
    for position in range(SURVEY_COLUMN_COUNT)
]

# Numeric features used to cluster users.
USER_FIELDS = ("review_count", "useful", "average_stars")

_RATINGS_SCHEMA = "line_id bigint, user_id string, business_id string, stars double"
_LINES_SCHEMA = "line_id bigint, line string"
_FILE_LINES_SCHEMA = "line_id bigint, file_name string, line string"

TABLE_SCHEMAS = {
    "survey_responses": ", ".join(f"{name} string" for name in SURVEY_COLUMNS),
    "survey_questions": "column_name string, question string, col_pos bigint",
    "survey_lines": _FILE_LINES_SCHEMA,
    "ratings_train": _RATINGS_SCHEMA,
    "ratings_test": _RATINGS_SCHEMA,
    "rating_feed": "event_id bigint, user_id string, business_id string, stars double, rated_at timestamp",
    "rating_lines": _FILE_LINES_SCHEMA,
    "review_words": "review_id bigint, word string",
    "basket_lines": _LINES_SCHEMA,
    "review_texts": "review_id bigint, business_id string, text string",
    "user_profiles": "user_id string, review_count bigint, useful bigint, average_stars double",
    "user_lines": _LINES_SCHEMA,
    "embeddings": "vec_id bigint, embedding array<double>",
}
