"""ECG signal analysis: time series, waveforms and heartbeats."""
