"""Language identification using sparse multinomial logistic regression on character n-grams.

``features`` turns texts into TF-IDF vectors, ``ftrl`` fits the weights, and ``model`` trains, calibrates and predicts.
"""

from vouchline.llm.language.features import NGrams
from vouchline.llm.language.ftrl import Ftrl
from vouchline.llm.language.model import (
    LanguageModel,
    Training,
    identify_language,
    train_language_model,
)

__all__ = [
    "Ftrl",
    "LanguageModel",
    "NGrams",
    "Training",
    "identify_language",
    "train_language_model",
]
