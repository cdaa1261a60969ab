"""Weekly scenario flows resampled to days, stages and blocks."""
