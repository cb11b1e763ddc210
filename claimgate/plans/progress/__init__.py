"""Reports on progress logs."""
