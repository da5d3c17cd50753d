"""Default models: preprocessing, learners, tuning, storage, selection and scoring."""
