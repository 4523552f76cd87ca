"""DataFrame-in, DataFrame-out building blocks: sample validation, hash-drawn
sampling, score-store deduplication, exact ranking metrics, learners,
run-artefact parsing, skew-safe joins and ranks."""
