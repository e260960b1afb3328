"""Operations of a training-data pipeline: counting, cleaning, de-duplicating and mixing texts."""
