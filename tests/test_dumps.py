import json

import pytest
from reelfeed.plans.catalog import publish_documents
from reelfeed.sinks.documents import json_collection
from reelfeed.sinks.tables import Table
from tests.support import at, rating, table, title


def test_document_is_written_as_single_line_of_nested_json(spark, folder, tmp_path):
    publish_documents(
        table(spark, "titles", [title("t1", genres="War,Drama")]),
        table(spark, "ratings", []),
        table(spark, "rating_updates", [rating("t1", "7.5") | {"sent_at": at(1)}]),
        json_collection(spark, folder),
    )
    assert json.loads(
        "".join(file.read_text() for file in tmp_path.rglob("*.json"))
    ) == {
        "tconst": "t1",
        "primaryTitle": "A Title",
        "titleType": "movie",
        "genres": ["Drama", "War"],
        "baseline": None,
        "updates": 1,
        "recent": [
            {
                "sent_at": "2025-03-03T00:01:00.000000",
                "averageRating": 7.5,
                "numVotes": None,
            }
        ],
    }
