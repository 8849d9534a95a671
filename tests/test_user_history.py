"""Versions of customer profiles on invented new-user lines."""

import datetime as dt

from shoplake import model
from shoplake.operators import staging


def test_each_change_starts_a_version(spark):
    def user(user_id, email, city):
        return (user_id, "Ada", "Example", email, 34, "F", "Ohio", "1 Main St", "123", city, "US", 1.0, 2.0, "Search", dt.datetime(2024, 1, 1))

    def line(file_time, number, user_id, email, city, sender="001"):
        return (f"users_{file_time}_{sender}.csv", number, user_id, "Ada", "Example", email, "34", "f", "Ohio", "1 Main St", "123", city, "US", "1.0", "2.0", "Search", "2024-01-01 00:00:00")

    users = spark.createDataFrame([user(1, "a@x.org", "Dayton"), user(9, "z@x.org", None)], model.schema("site_users"))
    lines = [
        line("20240201_0600", 2, "1", " A@X.ORG", "Dayton"),  # the same but for case and spaces
        line("20240202_0600", 2, "1", "a@x.org", "Toledo"),
        line("20240203_0600", 2, "1", "a@x.org", "Akron"), line("20240203_0600", 3, "1", "a@x.org", "Toledo"),  # the later line counts
        line("20240204_0600", 2, "1", "a@x.org", "Dayton", "002"), line("20240204_0600", 9, "1", "a@x.org", "Akron"),
        line("20240205_0600", 2, "2", "b@x.org", None), line("20240205_0600", 3, None, "c@x.org", None),
        line("20240230_0600", 2, "1", "d@x.org", None), line("20240206_0600", 2, "x5", "e@x.org", None),
    ]
    versions, rejected = staging.user_history(users, spark.createDataFrame(lines, model.SIGNUP_SCHEMA))
    got = {(r.id, r.version): (r.valid_from and r.valid_from.day, r.valid_to and r.valid_to.day, r.city) for r in versions.collect()}
    assert got == {(1, 1): (None, 2, "Dayton"), (1, 2): (2, 4, "Toledo"), (1, 3): (4, None, "Dayton"), (9, 1): (None, None, None), (2, 1): (5, None, None)}
    assert sorted((r.file_name, r.line_number, r.failed_columns) for r in rejected.collect()) == [
        ("users_20240205_0600_001.csv", 3, ["id"]), ("users_20240206_0600_001.csv", 2, ["id"]), ("users_20240230_0600_001.csv", 2, ["file_name"]),
    ]
    assert staging.user_history(users.limit(0), spark.createDataFrame([], model.SIGNUP_SCHEMA))[0].count() == 0
