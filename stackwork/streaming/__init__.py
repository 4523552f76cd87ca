"""File streams that build the usage table and keep AUC current as input
files arrive, restarting from a checkpoint without losing or doubling rows."""
