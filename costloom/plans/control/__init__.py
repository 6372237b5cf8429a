"""Job orchestration: run planning, watermark advancement and the nightly pipeline."""
