{{route_comparison}}
