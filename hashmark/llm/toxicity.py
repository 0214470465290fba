"""Train the subword toxicity classifier on labelled documents and use it to score a corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from hashmark.llm.documents import score_texts
from hashmark.llm.examples import MAX_EXAMPLES, fit_in_shards
from hashmark.llm.subword_model import SubwordModel, train


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> SubwordModel:
    """Train on the full text of the documents whose ``toxic`` label is 0 or 1.

    Null ids and labels are skipped. One text is used per id, and examples are deduplicated by text and label.
    Other columns are ignored. If there are no examples, or no toxic ones, the model classifies every text as clean.

    Args:
        max_examples: maximum number of labelled documents to train on, sampled by a hash of their ids.
    """
    return fit_in_shards(docs, labels, "toxic", train, max_examples)


def toxicity_score(model: SubwordModel, column: str = "text") -> Column:
    """Return a column with the probability that the full text is toxic.

    No other column is read or modified, so identical texts get the same score.
    Null, empty and wordless texts get the score of an empty n-gram bag. A very long text is scored by a single task
    in linear time; because the score is based on a mean, a few toxic words have less effect on it.
    """
    return score_texts(model.scorer().probabilities, column)
