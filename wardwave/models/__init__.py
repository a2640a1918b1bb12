"""Models trained on beats, ECG segments and heart-rate histories."""
