SELECT seq, provider, symbol, ts, signal_name, signal_value, score, action FROM {{signal_changes}}
