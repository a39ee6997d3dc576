"""Support ticket topic classification: keyword rules, a model trained on their labels, and reports on both."""
