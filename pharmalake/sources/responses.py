"""Parse landed API responses. Failed requests and malformed responses produce no rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline

from pharmalake.functions.documents import parse_json_object
from pharmalake.functions.lists import evaluate_once
from pharmalake.sources.documents import parse_documents
from pharmalake.sources.markup import text_of, parse_xml


def parse_json_responses(responses: DataFrame, source: str, schema: str) -> DataFrame:
    """Return the `url` and top-level JSON fields of each response from `source`."""
    payload = evaluate_once(parse_json_object("response", schema)).alias("answer")
    parsed_df = responses.filter(col("source") == source).select("url", payload)
    return parsed_df.filter(col("answer").isNotNull()).select("url", "answer.*")


def extract_xml_elements(responses: DataFrame, source: str, tag: str) -> DataFrame:
    """Return the `attributes` and `text` of every `tag` element in responses from `source`, ignoring namespaces."""

    def parse_response(response: str) -> dict:
        root = parse_xml(response)
        elements = (
            []
            if root is None
            else [node for node in root.iter() if node.tag.rpartition("}")[2] == tag]
        )
        return {
            "elements": [
                {"attributes": node.attrib, "text": text_of(node)} for node in elements
            ]
        }

    source_responses = responses.filter(col("source") == source).select("response")
    schema = "elements array<struct<attributes: map<string, string>, text: string>>"
    return parse_documents(source_responses, "response", parse_response, schema).select(
        inline("elements")
    )
