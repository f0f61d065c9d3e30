"""Toxicity classification using multiple-instance learning.

A document is a bag of sentences and is toxic if any sentence is. Only documents are labelled, so the sentence-level
model is trained on the noisy-OR of its scores. The trained model can then identify individual toxic sentences.
"""

from kithmark.llm.toxicity.scoring import (
    THRESHOLD,
    ToxicityModel,
    drop_toxic,
    score_toxicity,
)
from kithmark.llm.toxicity.training import Training, train_toxicity

__all__ = [
    "THRESHOLD",
    "ToxicityModel",
    "Training",
    "drop_toxic",
    "score_toxicity",
    "train_toxicity",
]
