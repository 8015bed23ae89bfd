"""Threat hunting: typosquatting, takeovers, publisher rings, download spikes and CVE exposure."""
