"""Model training components: preprocessing stages, learners and model selection."""
